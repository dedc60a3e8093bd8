"""Stored intermediate tables can be removed, and nothing else is."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from custlens import session


def test_only_stored_tables_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_stored", [])  # other tests still read theirs
    stored = session.store(spark.range(5), "removal")
    kept = session.shared_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    folder = os.path.dirname(urlparse(stored.inputFiles()[0]).path)
    assert stored.count() == 5 and os.path.isdir(folder)
    session.remove_stored(spark)
    assert not os.path.exists(folder) and spark.read.parquet(kept).count() == 3
