"""Number parsing expressions that turn junk into NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction, optional
# exponent, optional outer spaces.  Spark's own cast would also take '12d',
# '12F', 'NaN' or 'Infinity', which are not numbers here.
DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Plain decimal text without exponent (prices).
PLAIN_DECIMAL = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"
# Unsigned digits with an optional fraction (what is left of a weight).
BARE_NUMBER = r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A weight with an optional pack count and a unit.
QUANTITY = r"\A\s*(?:([0-9]+)\s*x\s*)?([0-9]*\.?[0-9]+)\s*(kg|g|ml|l|oz|lb)?[\s.]*\z"

# Kilograms per unit for unit-aware weights (1 ml of product counts as 1 g).
KG_PER_UNIT = {"kg": 1.0, "g": 0.001, "ml": 0.001, "l": 1.0,
               "oz": 0.028349523125, "lb": 0.45359237}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(c) -> Column:
    """Decimal text to double; anything else (including NULL and numbers beyond a double) to NULL."""
    c = _col(c)
    number = F.trim(c).try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(number) != float("inf")), number)


def parse_price(c, symbol: str = "£") -> Column:
    """'£12.99' to 12.99 as decimal(18,2), rounded; '£1,200' or 'free' to NULL."""
    text = F.replace(_col(c), F.lit(symbol), F.lit(""))
    # the third decimal alone decides how the second is rounded
    exact = F.when(text.rlike(PLAIN_DECIMAL),
                   F.regexp_replace(F.trim(text), r"(\.[0-9]{3})[0-9]+", "$1").try_cast("decimal(38,3)"))
    return F.round(exact, 2).try_cast("decimal(18,2)")


def weight_to_kg(c) -> Column:
    """Weight text to kilograms by the catalogue's long-standing rule.

    Lower-case, keep only digits, 'g', 'k' and '.'.  If 'kg' remains, remove
    it and read the number; otherwise remove 'g', read the number and divide
    by 1000.  So '12 x 100g' gives 12.1 and '16oz' 0.016; text that leaves no
    valid number ('5k', 'n/a') gives NULL.
    """
    kept = F.regexp_replace(F.lower(_col(c)), r"[^0-9gk.]", "")
    as_kg = F.replace(kept, F.lit("kg"), F.lit(""))
    as_g = F.replace(kept, F.lit("g"), F.lit(""))
    return (F.when(kept.contains("kg"),
                   F.when(as_kg.rlike(BARE_NUMBER), as_kg.try_cast("double")))
            .otherwise(F.when(as_g.rlike(BARE_NUMBER), as_g.try_cast("double") / 1000.0)))


def weight_to_kg_unit_aware(c) -> Column:
    """Weight text to kilograms honouring pack counts and units.

    '12 x 100g' gives 1.2, '16oz' 0.45359237, '500' (no unit) 0.5; text that
    does not fit the pattern gives NULL.
    """
    text = F.lower(_col(c))
    fits = text.rlike(QUANTITY)
    packs = F.regexp_extract(text, QUANTITY, 1)
    amount = F.regexp_extract(text, QUANTITY, 2).try_cast("double")
    unit = F.regexp_extract(text, QUANTITY, 3)
    factor = F.lit(None).cast("double")
    for name, kg in KG_PER_UNIT.items():
        factor = F.when(unit == name, F.lit(kg)).otherwise(factor)
    factor = F.when(unit == "", F.lit(0.001)).otherwise(factor)
    count = F.when(packs == "", F.lit(1.0)).otherwise(packs.try_cast("double"))
    return F.when(fits, count * amount * factor)
