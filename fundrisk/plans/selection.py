"""One selection carried through linked tables, as a report does when a value is clicked.

Tables are linked in pairs by a column they share. A selection keeps some rows of one table; from there it
spreads along the links, in either direction, and each table reached keeps the rows whose key
stands in a kept row of the table before it. Rows are never multiplied, and tables out of reach
keep all their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fundrisk.operators.relational import cross_filter
from fundrisk.session import ensure_checkpoint_dir

#: Score tables that the report links, and the column that links them.
SCORE_LINKS = [
    ("performance_adherence", "short_term_liquidity", "fund_name"),
    ("performance_adherence", "long_term_exposure", "fund_name"),
    ("performance_adherence", "administrator_sanctions", "fund_name"),
    ("administrator_sanctions", "sector_concentration", "fund_id"),
    ("administrator_sanctions", "assignor_concentration", "fund_id"),
]


def routes(links: Sequence[tuple[str, str, str]], start: str) -> list[tuple[str, str, str]]:
    """The links in the order in which a selection in ``start`` follows them: from, to and key.

    A table that several ways lead to is reached by the shortest, and of these by the first listed.
    """
    order, reached = [], [start]
    for table in reached:  # grows while it is read
        for one, other, key in links:
            for here, there in ((one, other), (other, one)):
                if here == table and there not in reached:
                    order.append((here, there, key))
                    reached.append(there)
    return order


def carry_selection(tables: dict[str, DataFrame], links: Sequence[tuple[str, str, str]], start: str, condition: Column | str) -> dict[str, DataFrame]:
    """All ``tables``, each with the rows that the selection of ``condition`` in table ``start`` leaves.

    Keys compare exactly and NULL matches nothing. The keys handed from table to table are
    checkpointed, so a long chain doesn't compute its first tables again at every link.
    """
    if start not in tables:
        raise ValueError(f"unknown table {start!r}; expected one of {', '.join(tables)}")
    kept = tables | {start: tables[start].where(condition)}
    ensure_checkpoint_dir(kept[start].sparkSession)
    keys: dict[tuple[str, str], DataFrame] = {}
    for here, there, key in routes(links, start):
        if (here, key) not in keys:
            keys[here, key] = kept[here].select(key).distinct().checkpoint()
        kept[there] = cross_filter(tables[there], keys[here, key], [key])
    return kept
