"""Person-name splitting for "Last, First Middle" texts, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.common import empty_to_null


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def last_name(c) -> Column:
    """Text before the first comma, trimmed; the whole text when there is no comma."""
    c = _col(c)
    return F.when(F.instr(c, ",") > 0, F.trim(F.substring_index(c, ",", 1))).otherwise(F.trim(c))


def rest_after_comma(c) -> Column:
    """Text after the first comma, or null when there is no comma."""
    c = _col(c)
    pos = F.instr(c, ",")
    return F.when(pos > 0, F.substring(c, pos + 1, 1 << 30))


def words(text: Column, drop_commas: bool = False) -> Column:
    t = F.regexp_replace(text, ",", " ") if drop_commas else text
    return F.filter(F.split(F.trim(t), r"\s+"), lambda w: w != "")


def first_word_after_comma(c) -> Column:
    """First word after the first comma (null when none)."""
    return F.get(words(rest_after_comma(c)), 0)


def first_names_without_initial(c, drop_commas: bool = True) -> Column:
    """Words after the first comma, without a final one-letter word, joined by one space."""
    w = words(rest_after_comma(c), drop_commas)
    kept = F.when((F.size(w) > 0) & (F.length(F.get(w, F.size(w) - 1)) == 1),
                  F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0)))).otherwise(w)
    return empty_to_null(F.array_join(kept, " "))


def split_styles(c) -> dict[str, tuple[Column, Column]]:
    """(First, Middle) for the four feed styles of "Last, First Middle".

    a: First = first word, Middle = the rest; b: Middle = second word only;
    c: Middle = last of several words, First = the words before it;
    d: a final one-letter word is dropped and there is no Middle.
    Texts without a comma give null First and Middle.
    """
    c = _col(c)
    has = F.instr(c, ",") > 0
    w = words(rest_after_comma(c))
    k = F.size(w)
    none = F.lit(None).cast("string")

    def g(expr):
        return F.when(has, empty_to_null(expr))

    a = (g(F.get(w, 0)), g(F.array_join(F.slice(w, 2, F.greatest(k - 1, F.lit(0))), " ")))
    b = (g(F.get(w, 0)), g(F.get(w, 1)))
    cc = (g(F.when(k > 1, F.array_join(F.slice(w, 1, F.greatest(k - 1, F.lit(0))), " ")).otherwise(F.get(w, 0))),
          g(F.when(k > 1, F.get(w, k - 1))))
    d = (g(first_names_without_initial(c, drop_commas=False)), none)
    return {"a": a, "b": b, "c": cc, "d": d}
