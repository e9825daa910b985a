"""Formats of personal data. All values are made up for the test or published as examples."""

import re

import pytest

from tagloom.llm.pseudonyms import Pseudonyms, iban_check, luhn_digit, replaced_documents


@pytest.mark.parametrize("kind, value", [
    ("phone", "(212) 555-0199"), ("phone", "212-555-0199"), ("phone", "1.212.555.0199"), ("phone", "020 7946 0958"), ("phone", "(01632) 960001"),
    ("phone", "01 23 45 67 89"), ("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432"), ("iban", "AT61 1904 3002 3457 3201"),
    ("card", "3782 822463 10005"), ("card", "3782-822463-10005"), ("date", "31/12/2020")])
def test_value_gets_a_pseudonym_of_its_format(kind, value):
    text, kinds = Pseudonyms("key").replace(f"Note {value} BANK, please")
    new = text.removeprefix("Note ").removesuffix(" BANK, please")
    assert kinds == [kind] and new != value and re.sub(r"\d", "0", re.sub("[A-Z]", "A", new)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", value))
    assert Pseudonyms("key").replace(new)[1] == [kind]
    plain = re.sub(r"\W", "", new)
    assert kind != "iban" or (plain[:2] == value[:2] and iban_check(plain[:2], plain[4:]) == plain[2:4])
    assert kind != "card" or luhn_digit(plain[:-1]) == plain[-1]
    assert kind != "date" or int(new[:2]) > 12 >= int(new[3:5])


@pytest.mark.parametrize("text", ["DE88 3704 0044 0532 0130 00", "3782 822463 10006", "31/13/2020", "31/02/2020", "012-3456", "112-555-0199"])
def test_invalid_numbers_stay(text):
    assert Pseudonyms("key").replace(text) == (text, [])


def test_documents_without_personal_data_are_returned_too(spark):
    docs = spark.createDataFrame([(1, "Call (212) 555-0199", "en"), (2, "nothing here", "en"), (3, None, None)], "doc_id int, text string, lang string")
    got = {r["doc_id"]: r for r in replaced_documents(docs, "key").collect()}
    assert got[1]["kinds"] == ["phone"] and tuple(got[2]) == (2, "nothing here", "en", 0, []) and tuple(got[3]) == (3, None, None, 0, [])
