"""Column functions: amount and recurrence parsing, dates, signs, tokens and stems."""

import pytest

from ledgerspark.functions import parsing as P
from ledgerspark.functions.text import porter_stem, stem_list, tokenize


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1e3", "1000.00"), ("0.005", "0.01"), ("-0.005", "-0.01"), (" 7.25 ", "7.25"), ("+15", "15.00"),
        ("1.", "1.00"), (".5", "0.50"), ("1_000", None), ("nan", None), ("inf", None), ("1,200.00", None),
        ("$20", None), ("-", None), ("", None), (" ", None), ("12.5.1", None), ("٣٠", None), (None, None),
        ("99999999999999999.99", None), ("1d", None),
    ],
)
def test_parse_amount(spark, text, expected):
    value = spark.createDataFrame([(text,)], "s string").select(P.parse_amount("s")).first()[0]
    assert (None if value is None else str(value)) == expected


@pytest.mark.parametrize(
    "text,value", [(None, 0), ("00", 0), ("-7", -7), (" 30", 30), ("2.5", None), ("", None), ("abc", None),
                   ("99999999999", None)],
)
def test_parse_recurrence(spark, text, value):
    assert spark.createDataFrame([(text,)], "s string").select(P.parse_recurrence("s")).first()[0] == value


@pytest.mark.parametrize(
    "text,iso",
    [
        ("2024-02-29 10:11:12", "2024-02-29T10:11:12"), ("2024-02-29", "2024-02-29T00:00:00"),
        ("12/31/2023", "2023-12-31T00:00:00"), ("2024-06-31 10:00:00", None), ("31/12/2023", None),
        ("2024-10-28 10:25:57.000000", "2024-10-28T10:25:57"), ("yesterday", None), ("", None), (None, None),
    ],
)
def test_statement_dates(spark, text, iso):
    v = spark.createDataFrame([(text,)], "s string").select(P.parse_statement_date("s")).first()[0]
    assert (None if v is None else v.isoformat()) == iso


def test_signed_amount_only_exact_expense_is_negative(spark):
    from decimal import Decimal

    rows = [(5, "expense"), (-5, "Expense"), (-5, "income"), (5, None), (-5, "")]
    df = spark.createDataFrame([(Decimal(a), k) for a, k in rows], "a decimal(18,2), k string")
    assert [float(r[0]) for r in df.select(P.signed_amount("a", "k")).collect()] == [-5, 5, 5, 5, 5]


def test_tokenize_words_digits_and_punctuation(spark):
    # made-up text mixing accents, a no-break space, a tab and an emoji
    text = "Kids' naïve ¿qué? 42x tab\tend😀!!"
    toks = spark.createDataFrame([(text,), (None,), ("   ",)], "q string").select(tokenize("q")).collect()
    assert toks[0][0] == ["Kids", "'", "naïve", "¿", "qué", "?", "42x", "tab", "end", "😀", "!", "!"]
    assert toks[1][0] == [] and toks[2][0] == []
    assert "".join(toks[0][0]) == "".join(text.split())


@pytest.mark.parametrize(
    "word,stem",
    [("caresses", "caress"), ("ponies", "poni"), ("feed", "feed"), ("agreed", "agre"), ("motoring", "motor"),
     ("hopping", "hop"), ("filing", "file"), ("happy", "happi"), ("relational", "relat"),
     ("conditional", "condit"), ("generalizations", "gener"), ("controll", "control"), ("roll", "roll"),
     ("organize", "organ"), ("organizes", "organ"), ("organizing", "organ"), ("is", "i"), ("?", "?")],
)
def test_porter_stemmer(word, stem):
    assert porter_stem(word) == stem


def test_stems_lower_case_first():
    assert stem_list(["Organizing", "ORGANIZES", "?"]) == ["organ", "organ", "?"]
