"""Canonical instrument symbols as a Column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.text import trim_unicode
from tickwright.schema import DEFAULT_QUOTES


def canonical_symbol(raw: Column, quotes: Sequence[str] = DEFAULT_QUOTES) -> Column:
    """Rewrite a symbol to ``BASE-QUOTE``.

    Trim Unicode white space and upper-case, then apply the first rule that
    matches: keep a symbol that contains ``-``; replace every ``/`` by ``-``;
    split off the first quote in ``quotes`` that the symbol ends with and is
    longer than; otherwise keep it.  Unknown symbols are not errors, and the
    rewrite is idempotent.
    """

    def rewritten(s: Column) -> Column:
        rule = F.when(s.contains("-"), s).when(s.contains("/"), F.translate(s, "/", "-"))
        for quote in quotes:
            n = len(quote)
            rule = rule.when(
                s.endswith(quote) & (F.length(s) > n),
                F.concat(F.left(s, F.length(s) - F.lit(n)), F.lit("-" + quote)),
            )
        return rule.otherwise(s)

    # As the element of an array the trimmed symbol is computed once, not anew in every rule.
    return F.get(F.transform(F.array(F.upper(trim_unicode(raw))), rewritten), F.lit(0))
