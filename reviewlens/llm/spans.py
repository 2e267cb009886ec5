"""Places of regular expression matches, with Spark's own functions.

A lambda that looks at a whole array would compute it anew for every element, and
one that appends to an array copies it each time. Texts may hold very many
matches, so arrays are bound to a name first, and running values are built in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose running values are built by appending; a longer array is cut into such blocks.
_BLOCK = 128
_FAR = (1 << 31) - 1


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, merge: Callable[[Column, Column], Column], first: int) -> Column:
    """For each element of an array of ints, all elements before it merged; ``first``, which must not change what it is merged with, for the first."""

    def scan(part: Column) -> Column:
        """(everything merged, the value before each element)."""
        start = F.struct(F.lit(first).alias("total"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(
            part, start,
            lambda s, v: F.struct(merge(s["total"], v).alias("total"), F.concat(s["before"], F.array(s["total"])).alias("before")),
        )

    def joined(blocks: Column) -> Column:
        earlier = scan(F.transform(blocks, lambda b: b["total"]))["before"]
        return F.flatten(F.zip_with(blocks, earlier, lambda b, e: F.transform(b["before"], lambda v: merge(e, v))))

    def cut(all_values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(all_values) / _BLOCK).cast("int"))
        return bound(F.transform(numbers, lambda k: scan(F.slice(all_values, k * _BLOCK + 1, _BLOCK))), joined)

    return bound(values, lambda v: F.when(F.size(v) > _BLOCK, cut(v)).otherwise(scan(v)["before"]))


def match_spans(text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length, context: int = 0) -> Column:
    """Array of (start, end, value, left) for the leftmost non-overlapping matches of a pattern that never matches nothing.

    ``measure`` sizes a piece of text: characters by default, so that
    positions count code points and ``end`` is exclusive. ``left`` is what stands
    before a match: up to ``context`` characters, no farther back than the last match but one.
    """
    between = F.split(text, pattern, -1)
    pieces = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), between,
        lambda m, b: F.struct(
            m.alias("value"), measure(b).alias("gap"), measure(m).alias("size"), (F.right(b, F.lit(context)) if context else F.lit("")).alias("left")
        ),
    )

    def placed(found: Column) -> Column:
        before = running(F.transform(found, lambda p: p["gap"] + p["size"]), lambda a, b: a + b, 0)
        spans = F.zip_with(
            found, before,
            lambda p, at: F.struct(
                (at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("end"), p["value"].alias("value"), p["left"].alias("left")
            ),
        )
        if not context:
            return spans

        def reaching_back(all_spans: Column) -> Column:
            def left(s: Column, i: Column) -> Column:
                last = F.get(all_spans, i - 1)
                return F.right(F.concat(F.coalesce(F.concat(last["left"], last["value"]), F.lit("")), s["left"]), F.lit(context))

            return F.transform(all_spans, lambda s, i: s.withField("left", left(s, i)))

        return bound(spans, reaching_back)

    # The piece after the last match has no match to go with.
    return bound(F.filter(pieces, lambda p: p["value"].isNotNull()), placed)


def free_of(found: Column, taken: Column) -> Column:
    """The spans of ``found`` that share no place with one of ``taken``, by start; both are arrays of structs with start and end.

    All spans are put in order once. One is free if every taken span before it
    has ended and none after it begins too early.
    """

    def choose(spans: Column) -> Column:
        marks = F.array_sort(
            F.concat(
                F.transform(spans, lambda s, i: F.struct(s["start"].alias("start"), s["end"].alias("end"), i.alias("at"))),
                F.transform(taken, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(-1).alias("at"))),
            )
        )

        def clear(ordered: Column) -> Column:
            ends = F.transform(ordered, lambda m: F.when(m["at"] < 0, m["end"]).otherwise(-1))
            starts = F.transform(F.reverse(ordered), lambda m: F.when(m["at"] < 0, m["start"]).otherwise(_FAR))
            room = F.arrays_zip(
                ordered.alias("mark"), running(ends, F.greatest, -1).alias("ended"), F.reverse(running(starts, F.least, _FAR)).alias("next")
            )
            free = F.filter(room, lambda r: (r["mark"]["at"] >= 0) & (r["ended"] <= r["mark"]["start"]) & (r["next"] >= r["mark"]["end"]))
            return F.transform(free, lambda r: spans[r["mark"]["at"]])

        return bound(marks, clear)

    return bound(found, lambda spans: F.when((F.size(spans) > 0) & (F.size(taken) > 0), choose(spans)).otherwise(spans))
