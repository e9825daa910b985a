"""Profile, audience and catalog jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from tagloom.operators.profiles import paginate
from tagloom.plans import profiles as J
from tagloom.plans import profiles_sql as S
from tagloom.plans.common import Tables
from tagloom.plans.member_tags import tag_gender
from tagloom.sources.store import PartitionedTable
from tests.oracle import assert_same

CASES = [
    (J.import_profile_lists, S.PROFILE_LONG),
    (J.profile_lists, S.PROFILE_LISTS),
    (J.profile_wide, S.PROFILE_WIDE),
    (J.merge_profiles, S.MERGE_GENDER_PROFILES),
    (J.build_user_profiles, S.BUILD_USER_PROFILES),
    (J.tag_composites, S.COMPOSITES_MET),
    (J.audience_any, S.AUDIENCE_ANY),
    (J.audience_all, S.AUDIENCE_ALL),
    (J.tag_coverage, S.TAG_COVERAGE),
    (J.sample_members, S.SAMPLE_MEMBERS),
    (J.paginate_audience, S.PAGINATE_AUDIENCE),
    (J.portraits, S.PORTRAITS),
    (J.taxonomy_paths, S.TAXONOMY_PATHS),
    (J.taxonomy_leaves, S.TAXONOMY_LEAVES),
    (J.search_taxonomy, S.SEARCH_TAXONOMY),
    (J.catalog_summary, S.CATALOG_SUMMARY),
    (J.load_tag_sources, S.LOAD_TAG_SOURCES),
    (J.profile_changes, S.PROFILE_CHANGES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_export_audience_writes_header_and_masks(spark, sf001, scratch):
    rows = J.export_audience(spark, sf001, out=scratch + "/export")
    assert_same(rows, S.EXPORT_AUDIENCE, sf001)
    back = spark.read.option("header", True).csv(scratch + "/export")
    assert back.columns == ["member_id", "name", "email", "mobile"]
    assert back.count() == rows.count()


def test_a_tag_job_leaves_other_dimensions_files_alone(spark, sf0001, scratch):
    J.build_user_profiles(spark, sf0001, store=scratch)
    table = PartitionedTable(spark, scratch)
    before = table._manifest()["parts"]
    rows = table.read().collect()
    tag_gender(spark, sf0001, store=scratch)
    after = table._manifest()["parts"]
    gender = str(Tables(spark, sf0001).dimension("gender").id)
    assert {part for part in before if after[part] != before[part]} == {gender} and set(after) == set(before)
    assert sorted(table.read().collect()) == sorted(rows)


def test_pages_deep_in_an_audience(spark):
    audience = spark.range(1000).select((F.col("id") * 7 % 1000).alias("entity_id"))
    page = paginate(audience, page=60, size=15).orderBy("position").collect()
    assert [tuple(r) for r in page] == [(k + 1, k, 1000) for k in range(885, 900)]
    assert paginate(audience, page=68, size=15).count() == 0
