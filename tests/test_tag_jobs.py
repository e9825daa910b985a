"""Tag jobs against their reference SQL on the sf0.01 tables."""

import pytest

from tagloom.plans import member_tags as J
from tagloom.plans import member_tags_sql as S
from tests.oracle import assert_same

CASES = [
    (J.tag_gender, S.GENDER_TAGS),
    (J.tag_job, S.JOB_TAGS),
    (J.tag_political_status, S.POLITICAL_STATUS_TAGS),
    (J.tag_marital_status, S.MARITAL_STATUS_TAGS),
    (J.tag_nationality, S.NATIONALITY_TAGS),
    (J.tag_birth_decade, S.BIRTH_DECADE_TAGS),
    (J.tag_zodiac, S.ZODIAC_TAGS),
    (J.tag_purchase_recency, S.PURCHASE_RECENCY_TAGS),
    (J.tag_usual_payment, S.USUAL_PAYMENT_TAGS),
    (J.tag_latest_payment, S.LATEST_PAYMENT_TAGS),
    (J.tag_average_order, S.AVERAGE_ORDER_TAGS),
    (J.tag_largest_order, S.LARGEST_ORDER_TAGS),
    (J.tag_purchase_frequency, S.PURCHASE_FREQUENCY_TAGS),
    (J.tag_return_rate, S.RETURN_RATE_TAGS),
    (J.tag_discount_depth, S.DISCOUNT_DEPTH_TAGS),
    (J.tag_last_login, S.LAST_LOGIN_TAGS),
    (J.tag_dwell_time, S.DWELL_TIME_TAGS),
    (J.tag_time_of_day, S.TIME_OF_DAY_TAGS),
    (J.tag_device, S.DEVICE_TAGS),
    (J.tag_preference, S.PREFERENCE_TOP3),
    (J.tag_touched, S.TOUCHED_PAGES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
