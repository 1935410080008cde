"""Look up what held at the time of each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

DAY = 86_400


def with_period(events: DataFrame, periods: DataFrame, keys: Sequence[str], at: str,
                since: str = "valid_from", until: str = "valid_to", span: int = 30 * DAY) -> DataFrame:
    """Left-join each event with the period of its keys that covers its time ``at``.

    Periods are half-open, ``[since, until)``, and a NULL ``until`` never ends.  Both sides meet
    on the keys and on a slot of ``span`` seconds, for which a longer period is repeated, so
    neither a key with many events nor one with many periods ends up in a single task, and no
    event is compared with periods of other times.  Events of later slots than the last one in
    which a period begins share that slot; only then can periods without end be repeated up to
    there.  An event covered by several periods is returned with each; NULL keys match nothing.
    ``periods`` is read twice, so it should be a stored table.
    """
    def slot(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(span * 10**6))

    last = F.lit(periods.agg(F.max(slot(F.col(since)))).first()[0])
    others = [c for c in periods.columns if c not in keys]
    spread = periods.select(*[F.col(k).alias(f"period {k}") for k in keys], F.struct(*others).alias("period"),
                            F.explode(F.sequence(slot(F.col(since)), F.coalesce(F.least(slot(F.col(until)), last), last)))
                            .alias("period slot"))
    covers = ((F.least(slot(F.col(at)), last) == F.col("period slot")) & (F.col(at) >= F.col("period")[since])
              & (F.col("period")[until].isNull() | (F.col(at) < F.col("period")[until])))
    for k in keys:
        covers = covers & (events[k] == F.col(f"period {k}"))
    return events.join(spread, covers, "left").select(
        *[events[f"`{c}`"] for c in events.columns], "period")
