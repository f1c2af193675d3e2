"""Normalize text to a template by replacing numbers, names and units with placeholders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
    when,
    zip_with,
)

from ledgerload.operators.frames import with_columns_no_pushdown

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN_PATTERN = r"\p{L}++|[0-9]++(?:[.,][0-9]++)*+|[%$€£°]"

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, currency, percentage and temperature.
_UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml l milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ cent cents dollar dollars euro euros rouble roubles rupee rupees yen
    % percent ° degree degrees celsius fahrenheit kelvin
""".split()

# English words that often start a sentence, and are not names even when capitalized.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some any no he she it we you they his her its our
    their there what which who whose when where why how if then but and or so as at after before by
    during for from in of on to with is are was were do does did can could will would
    assume calculate compute consider determine find given let solve suppose write
""".split()


def with_template(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` and add its lowercase ``words`` and normalized ``template``.

    A token is a run of letters, a number or a unit symbol. Any mixed-case word other than a common
    sentence starter counts as a name. Tokens are classified without context, so a passage has the
    same template wherever it appears. Both arrays are null if the text is null.
    """
    df = with_columns_no_pushdown(
        df, tokens=regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    df = with_columns_no_pushdown(
        df, words=transform("tokens", lambda token: lower(token))
    )
    return with_columns_no_pushdown(
        df, template=zip_with("tokens", "words", _normalize_token)
    ).drop("tokens")


def is_slot(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.startswith("<")


def _normalize_token(token: Column, word: Column) -> Column:
    starts_with_digit = (word < ":") & (word >= "0")
    return (
        when(starts_with_digit | word.isin(_NUMBER_WORDS), NUMBER)
        .when(word.isin(_UNITS), UNIT)
        .when(
            (token != word) & (token != upper(token)) & ~word.isin(_SENTENCE_STARTERS),
            NAME,
        )
        .otherwise(word)
    )
