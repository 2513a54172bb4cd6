"""Recursive means over ordered series, run as Arrow-batched Python stages.

``E(x, a, m)`` is the recursive mean used by EMA, Wilder smoothing, MACD, RSI
and ATR: it starts at the series' first non-null ``x``; a later non-null ``x``
after ``k`` null rows gives ``y = (u*y + a*x) / (u + a)`` with
``u = (1-a)**(k+1)``; the output is null on null rows and until ``m``
non-null values have been seen. The recurrence runs during warm-up; only its
output is hidden.

Spark has no window function for this, so it is computed in
``groupBy(...).applyInArrow``. When a symbol is split into chunks (see
``series.plan_chunks``), the scan runs in three steps that keep every group
bounded:

1. each chunk is summarised on its own: leading nulls, first value, the
   composed affine map ``y -> C*y + D`` of its later updates, trailing nulls
   and the non-null count;
2. the summaries of one symbol (one row per chunk) are folded in order into
   the state entering each chunk;
3. each chunk is re-scanned from its entering state, emitting outputs.

Composing affine maps is exact algebra, so the split result equals the
sequential one up to floating-point rounding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.operators.series import CHUNK, SeriesLayout, order_columns

# Position of a row within its chunk after the first recursive round. Exact
# repeated rows tie on every order column, and later rounds read values the
# first round assigned by position, so they sort by this column instead.
POS = "_pos"


@dataclass(frozen=True)
class Ewm:
    """One recursive mean: ``output = E(source, alpha, min_periods)``."""

    output: str
    source: str
    alpha: float
    min_periods: int


@dataclass(frozen=True)
class Diff:
    """A derived input ``output = left - right``, null when either is null."""

    output: str
    left: str
    right: str


def ema_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def wilder_alpha(period: int) -> float:
    return 1.0 / period


# ---------------------------------------------------------------------------
# Kernels on float arrays with a separate null mask. A NaN that is a value,
# not a null, is carried through the recurrence as a value.
# ---------------------------------------------------------------------------


def ewm_array(x, null, alpha, m, state=(0.0, 0, 0, False)):
    """``E`` over ``x`` (``null`` marks null rows) from an entering state.

    Returns the output values, the output null mask and the leaving state
    ``(y, pending_nulls, seen, seeded)``. The first observation is combined
    with the entering state here; from there on the recursion is pandas'
    compiled ``ewm(adjust=False, ignore_na=False)``, which decays the old
    weight over null rows exactly as ``E`` does.
    """
    y, k, n, seeded = state
    size = x.size
    obs = ~null
    idx = np.flatnonzero(obs)
    if idx.size == 0:
        return np.full(size, np.nan), np.ones(size, dtype=bool), (y, k + size, n, seeded)
    j = int(idx[0])
    first = float(x[j])
    if seeded:
        u = (1.0 - alpha) ** (k + j + 1)
        first = (u * y + alpha * first) / (u + alpha)
    # From the first NaN value on, every output is NaN (as in the sequential form).
    nan_values = np.flatnonzero(obs & np.isnan(x))
    stop = int(nan_values[0]) if nan_values.size else size
    if seeded and np.isnan(y):
        stop = j
    vals = np.full(size, np.nan)
    if stop > j:
        seg = np.where(null[j:stop], np.nan, x[j:stop])
        seg[0] = first
        vals[j:stop] = pd.Series(seg).ewm(alpha=alpha, adjust=False, ignore_na=False).mean().to_numpy()
    seen = n + np.cumsum(obs)
    out_null = null | (seen < m)
    last = int(idx[-1])
    return vals, out_null, (float(vals[last]), size - 1 - last, int(n + idx.size), True)


def _per_segment(values, starts, lengths):
    """Running sums of ``values`` restarted at every segment start."""
    cs = np.cumsum(values)
    before = cs[starts] - values[starts]
    return cs - np.repeat(before, lengths)


def ewm_segments(x, null, starts, alpha, m):
    """``E`` over many series laid end to end, each starting from the empty state.

    ``starts`` holds the first row of every series (``starts[0] == 0``). The
    recursion is one call of pandas' compiled grouped ``ewm``, so the cost
    does not grow with the number of series. Returns values and null mask as
    ``ewm_array`` does.
    """
    size = x.size
    lengths = np.diff(np.append(starts, size))
    codes = np.repeat(np.arange(starts.size), lengths)
    obs = ~null
    seg = np.where(null, np.nan, x)
    vals = (
        pd.Series(seg).groupby(codes, sort=False)
        .ewm(alpha=alpha, adjust=False, ignore_na=False).mean()
        .droplevel(0).sort_index().to_numpy()
    )
    # From the first NaN value of a series on, its outputs are NaN.
    vals[_per_segment((obs & np.isnan(x)).astype(np.int64), starts, lengths) > 0] = np.nan
    seen = _per_segment(obs.astype(np.int64), starts, lengths)
    return vals, null | (seen < m)


def leaving_state(vals, null, start):
    """The state ``(y, pending_nulls, seen, seeded)`` after the series occupying ``[start:]``."""
    idx = np.flatnonzero(~null[start:])
    size = null.size - start
    if idx.size == 0:
        return 0.0, size, 0, False
    last = int(idx[-1])
    return float(vals[start + last]), size - 1 - last, int(idx.size), True


def summarize_array(x, null, alpha):
    """Chunk summary ``(lead, first, C, D, trail, count)`` independent of the entering state.

    After the first observation every later one applies ``y -> c*y + d``;
    ``C`` and ``D`` compose those maps in order.
    """
    size = x.size
    idx = np.flatnonzero(~null)
    if idx.size == 0:
        return size, None, 1.0, 0.0, 0, 0
    c_acc, d_acc = 1.0, 0.0
    if idx.size > 1:
        u = (1.0 - alpha) ** (np.diff(idx).astype(np.float64))
        c = u / (u + alpha)
        d = alpha * x[idx[1:]] / (u + alpha)
        from_here = np.cumprod(c[::-1])[::-1]
        after = np.append(from_here[1:], 1.0)
        c_acc, d_acc = float(from_here[0]), float(np.sum(d * after))
    return int(idx[0]), float(x[idx[0]]), c_acc, d_acc, int(size - 1 - idx[-1]), int(idx.size)


def compose_summaries(a, b, alpha):
    """Summary of a piece ``a`` of a chunk followed directly by the piece ``b``.

    The first observation of ``b`` follows the last one of ``a`` after
    ``trail(a) + lead(b)`` nulls; its update and then ``b``'s map are
    composed after ``a``'s map.
    """
    la, fa, ca, da, ta, na = a
    lb, fb, cb, db, tb, nb = b
    if not na:
        return la + lb, fb, cb, db, tb, nb
    if not nb:
        return la, fa, ca, da, ta + lb, na
    u = (1.0 - alpha) ** (ta + lb + 1)
    c = u / (u + alpha)
    d = alpha * fb / (u + alpha)
    return la, fa, cb * c * ca, cb * (c * da + d) + db, tb, na + nb


def _from_list(xs):
    null = np.array([v is None for v in xs], dtype=bool)
    x = np.array([np.nan if v is None else float(v) for v in xs], dtype=np.float64)
    return x, null


def run_ewm(xs, alpha, m, state=(0.0, 0, 0, False)):
    """``E`` over a list (None for null) from an entering state ``(y, pending_nulls, seen, seeded)``."""
    vals, out_null, st = ewm_array(*_from_list(xs), alpha, m, state)
    return [None if z else float(v) for v, z in zip(vals, out_null)], st


def summarize_ewm(xs, alpha):
    """``summarize_array`` over a list with None for nulls."""
    return summarize_array(*_from_list(xs), alpha)


def fold_summaries(rows, alpha):
    """Entering states of consecutive chunks from their summaries, in chunk order."""
    q = 1.0 - alpha
    y, k, n, seeded = 0.0, 0, 0, False
    states = []
    for lead, first, c_acc, d_acc, trail, cnt in rows:
        states.append((y, k, n, seeded))
        if not cnt:
            k += lead
            continue
        if seeded:
            u = q ** (k + lead + 1)
            y1 = (u * y + alpha * first) / (u + alpha)
        else:
            y1 = first
        y = c_acc * y1 + d_acc
        k = trail
        n += cnt
        seeded = True
    return states


def _values(tbl: pa.Table, name: str):
    """A column as float values (NaN at nulls) and its null mask."""
    col = tbl.column(name)
    null = np.asarray(pc.is_null(col).to_numpy(zero_copy_only=False), dtype=bool)
    x = np.asarray(pc.fill_null(col.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False),
                   dtype=np.float64)
    return x, null


def _output(vals, null) -> pa.Array:
    return pa.array(vals, type=pa.float64(), mask=null)


def _sorted(tbl: pa.Table, keys: list[str]) -> pa.Table:
    if tbl.num_rows <= 1:
        return tbl
    idx = pc.sort_indices(tbl, sort_keys=[(k, "ascending") for k in keys], null_placement="at_start")
    return tbl.take(idx)


def _column(tbl: pa.Table, name: str):
    return tbl.column(name).to_pylist()


def _utc(arr):
    """Spark expects returned timestamps labelled ``UTC`` whatever the session zone."""
    if pa.types.is_timestamp(arr.type) and arr.type.tz not in (None, "UTC"):
        return arr.cast(pa.timestamp(arr.type.unit, tz="UTC"))
    return arr


# ---------------------------------------------------------------------------
# Spark plans.
# ---------------------------------------------------------------------------


def _out_schema(df: DataFrame, steps, drop: tuple[str, ...] = ()) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in drop]
    fields += [T.StructField(s.output, T.DoubleType(), True) for s in steps]
    return T.StructType(fields)


def _series_starts(tbl: pa.Table, by: list[str]) -> np.ndarray:
    """First row of every run of equal keys (nulls equal to nulls)."""
    change = np.zeros(tbl.num_rows, dtype=bool)
    change[0] = True
    for c in by:
        codes, _ = pd.factorize(tbl.column(c).to_pandas(), use_na_sentinel=False)
        change[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(change)


def _single_pass(layout: SeriesLayout, steps) -> DataFrame:
    """All steps in one ordered scan: rows clustered by key and sorted in series order.

    Arrow batches of a partition arrive in that order; a series that runs
    across a batch boundary continues from the state the previous batch left,
    so memory is bounded by the batch, not by the length of any series.
    """
    df = layout.df
    by = list(layout.by)
    keys = [POS] if POS in df.columns else order_columns(layout.time_col)
    names = [f.name for f in df.schema.fields]
    def scan(batches):
        last_key = None
        carry: dict[str, tuple] = {}
        for batch in batches:
            tbl = pa.Table.from_batches([batch])
            n = tbl.num_rows
            if n == 0:
                continue
            starts = _series_starts(tbl, by)
            first_key = tuple(tbl.column(c)[0].as_py() for c in by)
            continuing = last_key is not None and first_key == last_key
            head_end = int(starts[1]) if starts.size > 1 else n
            rest = starts[1:] - head_end
            cols = {}
            for s in steps:
                if isinstance(s, Diff):
                    a = cols[s.left] if s.left in cols else _values(tbl, s.left)
                    b = cols[s.right] if s.right in cols else _values(tbl, s.right)
                    cols[s.output] = (a[0] - b[0], a[1] | b[1])
                    continue
                x, null = cols[s.source] if s.source in cols else _values(tbl, s.source)
                state = carry[s.output] if continuing else (0.0, 0, 0, False)
                vals = np.empty(n)
                out_null = np.empty(n, dtype=bool)
                vals[:head_end], out_null[:head_end], head_state = ewm_array(
                    x[:head_end], null[:head_end], s.alpha, s.min_periods, state)
                if rest.size:
                    vals[head_end:], out_null[head_end:] = ewm_segments(
                        x[head_end:], null[head_end:], rest, s.alpha, s.min_periods)
                    carry[s.output] = leaving_state(vals, null, int(starts[-1]))
                else:
                    carry[s.output] = head_state
                cols[s.output] = (vals, out_null)
            last_key = tuple(tbl.column(c)[n - 1].as_py() for c in by)
            arrays = [_utc(tbl.column(c)) for c in names] + [_output(*cols[s.output]) for s in steps]
            yield pa.RecordBatch.from_arrays(
                [a.combine_chunks() if isinstance(a, pa.ChunkedArray) else a for a in arrays],
                names=names + [s.output for s in steps],
            )

    ordered = df.repartition(*[F.col(c) for c in by]).sortWithinPartitions(*by, *keys)
    return ordered.mapInArrow(scan, _out_schema(df, steps))


def _split_round(layout: SeriesLayout, specs: list[Ewm]) -> DataFrame:
    """One round of independent ``Ewm`` specs over a chunked series."""
    df = layout.df
    by = list(layout.by)
    keys = order_columns(layout.time_col)
    sources = sorted({s.source for s in specs})

    summary_fields = [f for f in df.select(*by, CHUNK).schema.fields]
    for s in specs:
        summary_fields += [
            T.StructField(f"{s.output}__lead", T.LongType()),
            T.StructField(f"{s.output}__first", T.DoubleType()),
            T.StructField(f"{s.output}__c", T.DoubleType()),
            T.StructField(f"{s.output}__d", T.DoubleType()),
            T.StructField(f"{s.output}__trail", T.LongType()),
            T.StructField(f"{s.output}__cnt", T.LongType()),
        ]
    summary_schema = T.StructType(summary_fields)

    has_pos = POS in df.columns
    sort_keys = [POS] if has_pos else keys

    run_keys = by + [CHUNK]
    summary_arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in summary_schema.fields])
    suffixes = ("lead", "first", "c", "d", "trail", "cnt")

    def summarize(batches):
        # Rows arrive clustered by (key, chunk) in series order; the pieces of a
        # chunk in consecutive batches are composed, so no chunk is held whole.
        current, acc = None, None
        done: list[tuple] = []

        def flush():
            out = {c: [k[i] for k, _ in done] for i, c in enumerate(run_keys)}
            for sp in specs:
                for j, suffix in enumerate(suffixes):
                    out[f"{sp.output}__{suffix}"] = [summ[sp.output][j] for _, summ in done]
            done.clear()
            return pa.Table.from_pydict(out, schema=summary_arrow).to_batches()

        for batch in batches:
            tbl = pa.Table.from_batches([batch])
            n = tbl.num_rows
            if n == 0:
                continue
            bounds = [int(i) for i in _series_starts(tbl, run_keys)] + [n]
            for a, b in zip(bounds[:-1], bounds[1:]):
                run = tbl.slice(a, b - a)
                key = tuple(run.column(c)[0].as_py() for c in run_keys)
                piece = {sp.output: summarize_array(*_values(run, sp.source), sp.alpha) for sp in specs}
                if key != current:
                    if current is not None:
                        done.append((current, acc))
                    current, acc = key, piece
                else:
                    acc = {sp.output: compose_summaries(acc[sp.output], piece[sp.output], sp.alpha)
                           for sp in specs}
            if done:
                yield from flush()
        if current is not None:
            done.append((current, acc))
            yield from flush()

    summaries = (
        df.select(*by, CHUNK, *sort_keys, *sources)
        .repartition(*[F.col(c) for c in run_keys])
        .sortWithinPartitions(*run_keys, *sort_keys)
        .mapInArrow(summarize, summary_schema)
    )

    carry_fields = [f for f in df.select(*by, CHUNK).schema.fields]
    for s in specs:
        carry_fields += [
            T.StructField(f"{s.output}__y", T.DoubleType()),
            T.StructField(f"{s.output}__k", T.LongType()),
            T.StructField(f"{s.output}__n", T.LongType()),
            T.StructField(f"{s.output}__seeded", T.BooleanType()),
        ]
    carry_schema = T.StructType(carry_fields)

    def fold(tbl: pa.Table) -> pa.Table:
        tbl = _sorted(tbl, [CHUNK])
        out = {c: _column(tbl, c) for c in by + [CHUNK]}
        for s in specs:
            rows = zip(*[_column(tbl, f"{s.output}__{x}") for x in ("lead", "first", "c", "d", "trail", "cnt")])
            states = fold_summaries(list(rows), s.alpha)
            out[f"{s.output}__y"] = [st[0] for st in states]
            out[f"{s.output}__k"] = [st[1] for st in states]
            out[f"{s.output}__n"] = [st[2] for st in states]
            out[f"{s.output}__seeded"] = [st[3] for st in states]
        return pa.Table.from_pydict(out, schema=pa.schema(
            [pa.field(f.name, _arrow_type(f.dataType)) for f in carry_schema.fields]))

    carries = summaries.groupBy(*by).applyInArrow(fold, carry_schema).withColumn("_carry", F.lit(True))

    names = [f.name for f in df.schema.fields]
    merged = df.withColumn("_carry", F.lit(False)).unionByName(carries, allowMissingColumns=True)

    def emit(batches):
        # Rows arrive clustered by (key, chunk), each chunk's carry row first and
        # then its rows in series order, so a chunk may span many batches.
        current = None
        states: dict[str, tuple] = {}
        pos = 0
        for batch in batches:
            tbl = pa.Table.from_batches([batch])
            n = tbl.num_rows
            if n == 0:
                continue
            bounds = [int(i) for i in _series_starts(tbl, run_keys)] + [n]
            for a, b in zip(bounds[:-1], bounds[1:]):
                run = tbl.slice(a, b - a)
                key = tuple(run.column(c)[0].as_py() for c in run_keys)
                if key != current:
                    current, pos = key, 0
                    states = {s.output: (0.0, 0, 0, False) for s in specs}
                is_carry = np.asarray(run.column("_carry").to_numpy(zero_copy_only=False), dtype=bool)
                for i in np.flatnonzero(is_carry):
                    for s in specs:
                        states[s.output] = tuple(
                            run.column(f"{s.output}__{x}")[int(i)].as_py() for x in ("y", "k", "n", "seeded"))
                data = run.filter(pa.array(~is_carry)) if is_carry.any() else run
                if data.num_rows == 0:
                    continue
                new = []
                for s in specs:
                    vals, out_null, states[s.output] = ewm_array(
                        *_values(data, s.source), s.alpha, s.min_periods, states[s.output])
                    new.append(_output(vals, out_null))
                arrays = [_utc(data.column(c)) for c in names] + new
                extra = [s.output for s in specs]
                if not has_pos:
                    arrays.append(pa.array(np.arange(pos, pos + data.num_rows, dtype=np.int64)))
                    extra.append(POS)
                pos += data.num_rows
                yield pa.RecordBatch.from_arrays(
                    [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in arrays],
                    names=names + extra,
                )

    schema = _out_schema(df, specs)
    if not has_pos:
        schema = schema.add(T.StructField(POS, T.LongType(), False))
    ordered = merged.repartition(*[F.col(c) for c in run_keys]).sortWithinPartitions(
        *run_keys, F.col("_carry").desc(), *sort_keys)
    return ordered.mapInArrow(emit, schema)


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder so later stages read it once.

    Without a checkpoint folder (neither set on the context nor named by
    ``spark.checkpoint.dir``) the rows are recomputed instead, which gives
    the same result.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if not folder:
            return df
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    raise TypeError(f"unsupported key type {dt}")


def apply_recurrences(layout: SeriesLayout, steps) -> tuple[SeriesLayout, list[str]]:
    """Append the outputs of ``steps`` (``Ewm`` and ``Diff``) to the series.

    Returns the extended layout (still carrying ``_chunk``) and the names of
    the appended columns. Without chunking all steps run in one Python stage
    per symbol; with chunking, ``Diff`` steps become column expressions and
    the ``Ewm`` steps run in rounds of independent specs.
    """
    had_pos = POS in layout.df.columns
    if not layout.split:
        out = _single_pass(layout, steps)
        return SeriesLayout(out, layout.by, layout.time_col, False), [s.output for s in steps]

    df = layout.df
    done: set[str] = set(df.columns)
    pending = list(steps)
    produced: list[str] = []
    while pending:
        diffs = [s for s in pending if isinstance(s, Diff) and s.left in done and s.right in done]
        for s in diffs:
            df = df.withColumn(s.output, F.col(s.left) - F.col(s.right))
            done.add(s.output)
            produced.append(s.output)
        ready = [s for s in pending if isinstance(s, Ewm) and s.source in done]
        if ready:
            df = _split_round(SeriesLayout(df, layout.by, layout.time_col, True), ready)
            for s in ready:
                done.add(s.output)
                produced.append(s.output)
        if not diffs and not ready:
            missing = [getattr(s, "source", None) or (s.left, s.right) for s in pending]
            raise ValueError(f"recurrence inputs not available: {missing}")
        pending = [s for s in pending if s not in diffs and s not in ready]
        if ready and any(isinstance(s, Ewm) for s in pending):
            # The next round reads this one twice (summaries and re-scan).
            df = _cut_lineage(df)
    if POS in df.columns and not had_pos:
        df = df.drop(POS)
    return SeriesLayout(df, layout.by, layout.time_col, True), produced
