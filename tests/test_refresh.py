"""An incremental refresh after a load ends equal to a full rebuild."""

from fixturelake import jobs
from fixturelake.plans import pipeline


def test_refresh_equals_full_rebuild(spark, small_root):
    refreshed = jobs.refresh_standings(spark, small_root)
    full = pipeline.loaded(spark, small_root).after.fact_standings
    assert refreshed.count() == full.count()
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_changed_seasons_cover_stamped_rows(spark, small_root):
    changed = jobs.changed_seasons(spark, small_root)
    past = jobs.seasons_past_watermark(spark, small_root)
    assert past.exceptAll(changed).count() == 0
