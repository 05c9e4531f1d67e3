"""Insurance plan ids by the letter-value product rule.

The id is the client code followed by the first eight digits of the exact
product of the character values of the upper-cased plan text: A..Z count
1..26, a digit d counts d+1 and other characters are ignored.  The product
has no size limit, so it is carried as an array of base-10^14 limbs and
multiplied with nested `aggregate` folds, all inside the JVM.  Different
texts can share an id; it is a grouping code, not a unique key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limbs stay below 2**53 after a multiply by at most 26, so the carry division is exact.
LIMB_DIGITS = 14


def char_values(text: Column) -> Column:
    chars = F.filter(F.split(F.upper(text), ""), lambda ch: ch.rlike("^[A-Z0-9]$"))
    return F.transform(chars, lambda ch: F.when(ch.rlike("^[0-9]$"), ch.cast("int") + 1)
                       .otherwise(F.ascii(ch) - 64).cast("bigint"))


def exact_product_digits(values: Column) -> Column:
    """Decimal text of the exact product of an array of small positive integers."""
    base = F.lit(10 ** LIMB_DIGITS).cast("bigint")
    start = F.array(F.lit(1).cast("bigint"))

    def times(limbs, m):
        init = F.struct(F.array().cast("array<bigint>").alias("out"), F.lit(0).cast("bigint").alias("carry"))

        def step(acc, x):
            v = x * m + acc["carry"]
            return F.struct(F.concat(acc["out"], F.array(v % base)).alias("out"), ((v - v % base) / base).cast("bigint").alias("carry"))

        return F.aggregate(limbs, init, step,
                           lambda acc: F.when(acc["carry"] > 0, F.concat(acc["out"], F.array(acc["carry"])))
                           .otherwise(acc["out"]))

    limbs = F.aggregate(values, start, times)
    top = F.element_at(limbs, -1).cast("string")
    lower = F.reverse(F.slice(limbs, 1, F.size(limbs) - 1))
    return F.concat(top, F.array_join(F.transform(lower, lambda x: F.lpad(x.cast("string"), LIMB_DIGITS, "0")), ""))


def plan_id(client: Column, *parts: Column) -> Column:
    """Client || first 8 digits of the product for the concatenated parts (nulls as '')."""
    text = F.concat(*[F.coalesce(p, F.lit("")) for p in parts])
    return F.concat(F.coalesce(client, F.lit("")), F.substring(exact_product_digits(char_values(text)), 1, 8))
