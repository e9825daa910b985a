"""Jobs on added dimensions against their reference SQL, and the catalog's odd rows."""

import json

import pytest

from tagloom.operators.catalog import live_dimensions
from tagloom.plans import catalog_tags as C
from tagloom.plans import catalog_tags_sql as CS
from tagloom.plans import member_tags as J
from tagloom.plans import member_tags_sql as S
from tagloom.sources import fs
from tagloom.sources.descriptors import load_tag_sources
from tests.oracle import assert_same

CASES = [(C.tag_from_catalog, CS.TAGS_FROM_CATALOG), (C.tag_item_profiles, CS.ITEM_PROFILES), (J.tag_visit_frequency, S.VISIT_FREQUENCY_TAGS),
         (J.tag_login_frequency, S.LOGIN_FREQUENCY_TAGS), (J.tag_support_frequency, S.SUPPORT_FREQUENCY_TAGS), (J.tag_products_touched, S.PRODUCTS_TOUCHED)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)


def test_sources_that_dont_exist_are_reported(spark, sf0001, scratch):
    C.tag_from_catalog(spark, sf0001, scratch)
    assert json.loads(fs.read_text(spark, f"{scratch}/_rejected")) == {"2068": "no table loyalty_cards"}


def test_new_catalog_row_needs_no_code(spark):
    rows = [(1, "Size", "entity=member\nmethod=match\ntable=t\nselectFields= who , size \nwhereFields=ok\nwhereValues=YES", 4, 0, 1, 1),
            (2, "Large", " XL ", 5, 1, 2, 1), (3, "Also large", "xl", 5, 1, 1, 1), (4, "Gone", "s", 5, 1, 1, 0)]
    catalog = spark.createDataFrame(rows, "id bigint, name string, rule string, level int, pid bigint, ordinal int, state int")
    dim, = live_dimensions(catalog)
    options = {"selectFields": " who , size ", "whereFields": "ok", "whereValues": "YES"}
    source = spark.createDataFrame([(7, "xl", "yes"), (7, " Xl", " Yes"), (8, "xl", "no"), (9, "s", "yes"), (10, None, "yes"), (None, "xl", "yes")], "who int, size string, ok string")
    assert [tuple(r) for r in C.source_tags(source, [(dim, options)]).collect()] == [(7, 1, 3)]


def test_descriptor_with_a_repeated_key_is_not_ok(spark, sf0001):
    rule = "table=members\nselectFields=id,gender"
    rows = [(1, "A", rule + "\ntable=members", 4, 0, 1, 1), (2, "B", rule, 4, 0, 1, 1)]
    catalog = spark.createDataFrame(rows, "id bigint, name string, rule string, level int, pid bigint, ordinal int, state int")
    assert {r["dimension_id"]: r["ok"] for r in load_tag_sources(spark, catalog, sf0001).collect()} == {1: False, 2: True}
