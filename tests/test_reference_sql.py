"""Each job against its DuckDB statement over the same tables."""

import pytest

from audience_engine.plans import areas, ingest, profiles, reports, tags
from tests.helpers import duck, duck_rows, rows_of

CASES = [
    (reports.kpi_by_region, reports.KPI_BY_REGION_SQL),
    (reports.kpi_counters, reports.KPI_COUNTERS_SQL),
    (reports.region_counts, reports.REGION_COUNTS_SQL),
    (reports.kpi_by_app, reports.KPI_BY_APP_SQL),
    (reports.kpi_by_device, reports.KPI_BY_DEVICE_SQL),
    (reports.kpi_by_network, reports.KPI_BY_NETWORK_SQL),
    (reports.kpi_by_isp, reports.KPI_BY_ISP_SQL),
    (reports.kpi_by_channel, reports.KPI_BY_CHANNEL_SQL),
    (reports.kpi_by_app_channel, reports.KPI_BY_APP_CHANNEL_SQL),
    (reports.top_apps_by_spend, reports.TOP_APPS_BY_SPEND_SQL),
    (ingest.ip_region_join, ingest.IP_REGION_JOIN_SQL),
    (ingest.ip_location_join, ingest.IP_LOCATION_JOIN_SQL),
    (ingest.geohash_cells, ingest.GEOHASH_CELLS_SQL),
    (ingest.ods_dedup, ingest.ODS_DEDUP_SQL),
    (ingest.records_with_ids, ingest.RECORDS_WITH_IDS_SQL),
    (ingest.record_ids, ingest.RECORD_IDS_SQL),
    (tags.scan_dictionary, tags.SCAN_DICTIONARY_SQL),
    (tags.app_names, tags.APP_NAMES_SQL),
    (tags.tag_ad_type, tags.TAG_AD_TYPE_SQL),
    (tags.tag_channel, tags.TAG_CHANNEL_SQL),
    (tags.tag_age, tags.TAG_AGE_SQL),
    (tags.tag_gender, tags.TAG_GENDER_SQL),
    (tags.tag_region, tags.TAG_REGION_SQL),
    (tags.tag_keywords, tags.TAG_KEYWORDS_SQL),
    (profiles.profile_import_ids, profiles.PROFILE_IMPORT_IDS_SQL),
    (profiles.profile_import_tags, profiles.PROFILE_IMPORT_TAGS_SQL),
    (profiles.decay_tags, profiles.DECAY_TAGS_SQL),
    (areas.cell_centroids, areas.CELL_CENTROIDS_SQL),
    (areas.area_attach, areas.AREA_ATTACH_SQL),
    (areas.area_new_cells, areas.AREA_NEW_CELLS_SQL),
    (areas.area_known_cells, areas.AREA_KNOWN_CELLS_SQL),
    (tags.tag_area, tags.TAG_AREA_SQL),
    (tags.tag_app, tags.TAG_APP_SQL),
    (tags.tag_device, tags.TAG_DEVICE_SQL),
    (tags.record_tags, tags.RECORD_TAGS_SQL),
    (profiles.identity_vertices, profiles.IDENTITY_VERTICES_SQL),
    (profiles.identity_triplets, profiles.IDENTITY_TRIPLETS_SQL),
    (profiles.identity_edges, profiles.IDENTITY_EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium_tables, job, sql):
    df = job(spark, medium_tables)
    got = rows_of(df)
    want = duck_rows(duck(medium_tables), sql, df.columns)
    assert got == want
