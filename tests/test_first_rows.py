"""The preview equals the numbered fact's first rows."""

from helpers import rows_of
from playstar import jobs


def test_preview_holds_the_first_rows(spark, data_dir):
    fact = sorted(jobs.build_songplays(spark, data_dir).collect(), key=lambda r: r["songplay_id"])
    assert rows_of(jobs.preview_songplays(spark, data_dir)) == [tuple(r) for r in fact[:5]]
