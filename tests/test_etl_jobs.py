"""ETL and IO jobs against their reference SQL."""

import pytest

from tagloom.plans import etl as E
from tagloom.plans import etl_sql as S
from tagloom.plans import io as IO
from tests.oracle import assert_same

CASES = [
    (E.filter_compare, S.FILTER_COMPARE),
    (E.filter_presence, S.FILTER_PRESENCE),
    (E.filter_text, S.FILTER_TEXT),
    (E.count_matching, S.COUNT_MATCHING),
    (E.lookup_keys, S.LOOKUP_KEYS),
    (E.scan_range, S.SCAN_RANGE),
    (E.split_rows, S.SPLIT_ROWS),
    (E.route_rows, S.ROUTE_ROWS),
    (E.map_values, S.MAP_VALUES),
    (E.star_sales, S.STAR_SALES),
    (E.area_type_grid, S.AREA_TYPE_GRID),
    (E.duplicate_keys, S.DUPLICATE_KEYS),
    (E.add_sequence, S.ADD_SEQUENCE),
    (E.union_distinct, S.UNION_DISTINCT),
    (E.normalize_times, S.NORMALIZE_TIMES),
    (E.date_features, S.DATE_FEATURES),
    (E.hash_keys, S.HASH_KEYS),
    (E.reshape_columns, S.RESHAPE_COLUMNS),
    (E.mask_columns, S.MASK_COLUMNS),
    (E.classify_identifiers, S.CLASSIFY_IDENTIFIERS),
    (E.profile_columns, S.PROFILE_COLUMNS),
    (E.resolve_identities, S.RESOLVE_IDENTITIES),
    (IO.to_cells, S.TO_CELLS),
    (IO.delete_orders, S.DELETE_ORDERS),
    (IO.append_page_logs, S.APPEND_PAGE_LOGS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
