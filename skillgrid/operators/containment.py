"""Set-containment join: pair rows whose required set is a subset of a held set.

Catalyst cannot turn ``need ⊆ have`` into an equi-join, and a nested-loop join
costs |needs| x |haves| array tests.  The plan here is an *anchored* equi-join:

1. Count, over the held sets, how many hold each code that some need uses
   (partial aggregation; one small row per code).
2. Give every need its *anchor*: its rarest code (ties broken by the code).
3. Explode each held set into (have row, code) and equi-join on
   ``code = anchor`` (plus optional scope columns).  A need is only ever tested
   against held sets that contain its rarest code, and each (need, have) pair
   is produced at most once because a need has exactly one anchor and a held
   set lists each code once.
4. Verify the whole containment with ``array_except``.

Spark broadcasts the anchors when their size is under its threshold; otherwise both
sides are shuffled on the code and adaptive execution splits partitions of hot codes
(skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.codes import contains_all

_CODE = "_anchor_code"
_FREQ = "_anchor_freq"
_SET = "_set_digest"


STRATEGIES = {"auto": None, "broadcast": "broadcast", "shuffle": "shuffle_merge"}


def with_strategy(rows: DataFrame, strategy: str) -> DataFrame:
    """``rows`` with the join hint of ``strategy``; "auto" leaves the join to Spark."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    hint = STRATEGIES[strategy]
    return rows.hint(hint) if hint else rows


def choose_anchors(needs: DataFrame, haves: DataFrame, need_col: str, have_col: str) -> DataFrame:
    """One row per distinct need with its rarest code in column ``_anchor_code``."""
    need_cols = needs.columns
    need_codes = needs.select(F.explode(need_col).alias(_CODE)).distinct()
    freq = (haves.select(F.explode(have_col).alias(_CODE))
            .join(need_codes, _CODE, "left_semi")
            .groupBy(_CODE).agg(F.count(F.lit(1)).alias(_FREQ)))
    exploded = needs.select(*need_cols, F.explode(need_col).alias(_CODE))
    ranked = exploded.join(freq, _CODE, "left").withColumn(
        _FREQ, F.coalesce(F.col(_FREQ), F.lit(0)))
    best = F.min(F.struct(F.col(_FREQ), F.col(_CODE)))[_CODE]
    return ranked.groupBy(*need_cols).agg(best.alias(_CODE))


def _anchored_pairs(needs: DataFrame, haves: DataFrame, need_col: str, have_col: str,
                    on: list[str], strategy: str) -> DataFrame:
    anchors = choose_anchors(needs, haves, need_col, have_col)
    anchors = with_strategy(anchors, strategy)
    have_codes = haves.select(*haves.columns, F.explode(have_col).alias(_CODE))
    pairs = have_codes.join(anchors, [_CODE, *on], "inner")
    return pairs.where(contains_all(have_col, need_col)).drop(_CODE)


def set_containment_join(needs: DataFrame, haves: DataFrame, need_col: str, have_col: str,
                         on: list[str] | tuple[str, ...] = (), strategy: str = "auto",
                         distinct_sets: bool = False) -> DataFrame:
    """All (need, have) pairs with ``need_col ⊆ have_col`` and equal ``on`` columns.

    ``need_col`` and ``have_col`` are arrays of codes; order, repeats and extra
    held codes do not matter.  Needs are taken as a set of rows; a need with an
    empty or NULL array matches nothing.  Column names of the two sides must
    differ except for ``on``.

    ``strategy``: ``"broadcast"`` or ``"shuffle"`` force the join of held codes
    to anchors; ``"auto"`` leaves the choice to Spark.

    ``distinct_sets``: test each distinct held array once, then join the
    matches back to the have rows on the array's digest.  Worth it when many rows
    hold the same set (a member's skills rarely change from day to day); it costs
    one shuffle of the have rows by their set.  A set has many matches, so these
    carry the digest and not the codes, which would fill the memory of the join's sort.
    """
    on = list(on)
    needs = needs.where(F.size(need_col) > 0)
    if not distinct_sets:
        return _anchored_pairs(needs, haves, need_col, have_col, on, strategy)
    haves, digest = haves.where(F.size(have_col) > 0), F.unhex(F.sha2(F.to_json(have_col), 256)).alias(_SET)
    shapes = haves.select(*on, have_col).distinct().select("*", digest)
    by_shape = _anchored_pairs(needs, shapes, need_col, have_col, on, strategy).drop(have_col)
    return haves.select("*", digest).join(by_shape, [*on, _SET], "inner").drop(_SET)
