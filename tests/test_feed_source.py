"""The feed data source fetches on executors and parses like the recorded feed."""

from __future__ import annotations

import os

import pytest
from ledgerline.sources import feed
from ledgerline.sources.feed import read_json_feed


def _write_bodies(feed_rows, folder):
    urls = []
    for r in feed_rows:
        path = os.path.join(folder, f"page{r['FETCH_ID']}.json")
        with open(path, "w", encoding="utf-8") as f:
            f.write(r["BODY"])
        urls.append("file://" + path)
    return urls


def test_unusable_feed_raises_or_gives_typed_empty(spark, tmp_path):
    bad = tmp_path / "bad.json"
    bad.write_text('{"error": "rate limited"}')  # made-up error body of a failed fetch
    urls = ["file://" + str(bad), "file://" + str(tmp_path / "gone.json")]
    with pytest.raises(RuntimeError):
        read_json_feed(spark, urls)
    empty = read_json_feed(spark, urls, on_error="empty")
    assert empty.count() == 0
    assert empty.columns[:2] == ["FETCH_ID", "Application_ID"]
