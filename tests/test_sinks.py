"""Laws of the appending sinks: old rows kept, new ids above the old, nothing twice."""

import tempfile
from plantwatch.sources.marks import Marks


def test_newest_mark_is_found_after_every_commit(spark):
    marks = Marks(spark, tempfile.mkdtemp(prefix="marks-"))
    assert marks.newest() is None
    for version in range(1, 10):
        marks.add(version, f"folder-{version}")
        assert marks.newest() == (version, f"folder-{version}")
