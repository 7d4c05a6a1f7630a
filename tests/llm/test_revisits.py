"""Revisit resolution against a plain search through each URL's captures (records made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

from tintlab.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, record_type string, headers map<string,string>"


def test_same_as_plain_search(spark):
    rng, day = random.Random(6), dt.datetime(2024, 1, 1)
    spellings = ["http://A.org/x", "https://www.a.org:443/x#top", "http://a.org/y", "https://b.org", "http://b.org/"]
    page = dict(zip(spellings, ["ax", "ax", "ay", "b", "b"], strict=True))
    rows = []
    for i in range(900):
        url = spellings[0] if rng.random() < 0.6 else rng.choice(spellings)
        headers = {"ETag": rng.choice(["1", "2"]), "Content-Length": str(i), "X-Seen": str(i)} if rng.random() < 0.9 else None
        rows.append((i, url, day + dt.timedelta(hours=rng.randint(0, 300)), rng.choice(["response", "revisit", "revisit"]), headers))
    rows += [(1000, None, day, "revisit", None), (1001, "http://a.org/x", None, "revisit", None), (1002, "http://a.org/x", day, "metadata", None)]
    out = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, at, kind, headers in rows[:900]:
        if kind != "revisit":
            continue
        earlier = [(r[2], r[0], r[4]) for r in rows[:900] if r[3] == "response" and page[r[1]] == page[url] and r[2] < at]
        last = max(earlier, key=lambda r: r[:2], default=None)
        tag = (last and last[2] or {}).get("ETag")
        expected = "missing" if last is None else "unchecked" if headers is None else "resolved" if headers["ETag"] == tag else "changed"
        assert out[i].outcome == expected
        if expected == "resolved":
            assert out[i].response_id == last[1]
            assert out[i].headers["content-length"] == last[2]["Content-Length"]
            assert out[i].headers["x-seen"] == str(i)
    assert out[1000].outcome == out[1001].outcome == "missing"


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
