"""Repair conversations: the cheapest edits that leave alternating user and assistant turns.

A conversation is a sequence of symbols, one per turn: its role and its fault.  What a
symbol may cost, and how it moves the roles along, is a small min-plus matrix; a whole
conversation is the product of its turns' matrices.  Conversations share most of their
subsequences, so each task compresses its sequences by Re-Pair: the most frequent pair of
neighbours becomes a new symbol, again and again.  A symbol's matrix is computed once,
from those of its two parts, for all conversations that hold it.  Matrix entries carry the
edits' letters as ropes, which share the parts' ropes instead of copying them.

Long conversations are cut into segments.  Segments are solved apart and then joined, so
the turns of one conversation are spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from vantage.llm.staging import staged

ROLES = ("system", "user", "assistant")
OTHER = len(ROLES)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
FAULTS = 4
SYMBOLS = (len(ROLES) + 1) * FAULTS
SEGMENT_TURNS = 4096
PLACES = 8  # places reserved for each turn in the repaired order: two before it, its own, those after the last

# States between turns: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DUE = {NOTHING: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
COMPLETE = (NOTHING, AFTER_ASSISTANT)
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1


# --------------------------------------------------------------------------------------
# Ropes: a string, or a tuple (length, left rope, right rope)
# --------------------------------------------------------------------------------------

def rope_length(rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def joined(left, right):
    """The concatenation of two ropes, without copying long ones."""
    if not left or not right:
        return left or right
    if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= 16:
        return left + right
    return rope_length(left) + rope_length(right), left, right


def rope_text(rope) -> str:
    """The letters of a rope."""
    parts, todo = [], [rope]
    while todo:
        r = todo.pop()
        if isinstance(r, str):
            parts.append(r)
        else:
            todo += [r[2], r[1]]
    return "".join(parts)


def comes_first(a, b) -> bool:
    """Whether rope ``a`` sorts before rope ``b``; shared parts are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
        elif rope_length(x) >= rope_length(y) and not isinstance(x, str):
            left += [x[2], x[1]]
            right.append(y)
        elif isinstance(y, str):
            left += [x[2], x[1]]
            right.append(y)
        else:
            left.append(x)
            right += [y[2], y[1]]
    return not left and bool(right)


# --------------------------------------------------------------------------------------
# Min-plus matrices: {start state: {end state: (cost, rope of edits)}}
# --------------------------------------------------------------------------------------

def _keep_better(row: dict, end: int, cost: int, edits) -> None:
    old = row.get(end)
    if old is None or cost < old[0] or cost == old[0] and comes_first(edits, old[1]):
        row[end] = cost, edits


def then(row: dict, matrix: dict) -> dict:
    """The cheapest ways on from the ends of ``row`` through ``matrix``; equal costs go to the first in ASCII order."""
    out: dict = {}
    for middle, (cost, edits) in row.items():
        for end, (more, further) in matrix[middle].items():
            _keep_better(out, end, cost + more, joined(edits, further))
    return out


def product(first: dict, second: dict) -> dict:
    return {start: then(row, second) for start, row in first.items()}


INSERTS = {s: {s: (0, "")} for s in STATES}
for _s in STATES:
    _keep_better(INSERTS[_s], DUE[_s], INSERT_COST, "I")
    _keep_better(INSERTS[_s], DUE[DUE[_s]], 2 * INSERT_COST, "II")


def turn_matrix(symbol: int) -> dict:
    """What one turn may become, after any insertions before it."""
    role, fault = divmod(symbol, FAULTS)
    matrix: dict = {s: {s: (DELETE_COST, "D")} for s in STATES}
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for s in STATES:
            _keep_better(matrix[s], DUE[s], REROLE_COST + extra, "R")
            after = {0: AFTER_SYSTEM, 1: AFTER_USER, 2: AFTER_ASSISTANT}.get(role)
            if after == DUE[s] or after == AFTER_SYSTEM and s == NOTHING:
                _keep_better(matrix[s], after, KEEP_COST + extra, "K")
    return product(INSERTS, matrix)


def compress(sequences: list[bytes], uses: int) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair: the sequences in terms of further symbols, and the pair that each of those stands for.

    Pairs found fewer than ``uses`` times stay as they are.
    """
    ends = np.cumsum([len(s) + 1 for s in sequences])
    text = np.full(ends[-1] if len(ends) else 0, -1)
    mark = np.ones(len(text), bool)
    mark[ends - 1] = False
    text[mark] = np.frombuffer(b"".join(sequences), np.uint8)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = SYMBOLS + len(rules)
        inner = (text[:-1] >= 0) & (text[1:] >= 0)
        pairs = np.where(inner, text[:-1] * size + text[1:], size * size)
        counts = np.bincount(pairs, minlength=size * size + 1)[:-1] if size < 1024 else None
        if counts is None:
            found, times = np.unique(pairs[inner], return_counts=True)
            best, often = (int(found[times.argmax()]), times.max()) if len(found) else (0, 0)
        else:
            best, often = int(counts.argmax()), counts.max()
        if often < uses:
            break
        at = np.flatnonzero(pairs == best)
        if best // size == best % size:  # in a run of equal symbols, take every other pair
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        rules.append(divmod(best, size))
        text[at] = size
        text = np.delete(text, at + 1)
    stops = np.flatnonzero(text < 0)
    return [text[a:b] for a, b in zip(np.concatenate([[0], stops[:-1] + 1]).astype(int), stops)], rules


def sequence_matrices(sequences: list[bytes], uses: int = 16) -> dict[bytes, dict]:
    """The matrix of every distinct sequence of symbols, computed from those of shared subsequences."""
    distinct = sorted(set(sequences))
    short, rules = compress(distinct, uses)
    matrices = [turn_matrix(s) for s in range(SYMBOLS)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    out = {}
    for sequence, symbols in zip(distinct, short):
        matrix = matrices[symbols[0]]
        for s in symbols[1:]:
            matrix = product(matrix, matrices[s])
        out[sequence] = matrix
    return out


# --------------------------------------------------------------------------------------
# Conversations
# --------------------------------------------------------------------------------------

def _turns(rows: DataFrame) -> DataFrame:
    """Rows with what the repair needs of a turn; a null role or text counts as one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("mark"))


def _fault(text: str) -> Column:
    bare = F.rtrim(F.translate(text, "\t\n\v\f\r", "     "))
    return F.when(bare == "", BLANK).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def _segments(turns: DataFrame) -> DataFrame:
    """The turns' symbols and marks in order, at most ``SEGMENT_TURNS`` a row, with their place in the whole table."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "head", "mark", "copy"]
    small = turns.select("conv_id", "turn", "role", F.left("text", F.lit(40)).alias("head"), "mark", _fault("text").alias("fault"), (F.monotonically_increasing_id() % 1024).alias("copy"))
    placed = small.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = staged(placed.drop("head", "copy", "turn"), "turns")
    # The first of equal turns is no duplicate; it is found by aggregation and known by its place.
    firsts = placed.groupBy("conv_id", "mark").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role"))
    symbol = F.when(role == 0, OTHER).otherwise(role - 1) * FAULTS + fault
    judged = placed.join(firsts, "place", "left").select("conv_id", "place", "mark", symbol.cast("int").alias("symbol"))
    entries = F.array_sort(F.collect_list(F.struct("place", "symbol", "mark")))
    grouped = judged.groupBy("conv_id", F.floor(F.col("place") / SEGMENT_TURNS).alias("block")).agg(entries.alias("e"))
    return grouped.select("conv_id", F.col("e")[0]["place"].alias("place"), F.col("e")["symbol"].alias("symbols"), F.col("e")["mark"].alias("marks"))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each segment's matrix: entry ``4 * start + end`` of ``costs`` and ``edits``; unreachable ends are null."""
    for batch in batches:
        sequences = [np.asarray(s, np.uint8).tobytes() for s in batch["symbols"].to_pylist()]
        flat = {}
        for sequence, matrix in sequence_matrices(sequences).items():
            entries = [matrix[a].get(b, (None, None)) for a in STATES for b in STATES]
            flat[sequence] = [c for c, _ in entries], [None if e is None else rope_text(e) for _, e in entries]
        costs, edits = ([flat[s][i] for s in sequences] for i in range(2))
        yield pa.record_batch([*batch.columns, pa.array(costs, pa.list_(pa.int64())), pa.array(edits, pa.list_(pa.string()))], [*batch.schema.names, "costs", "edits"])


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


CHOSEN = "place long, start int, edits string, last boolean, cost long, blank long, duplicate long, truncated long, illegal long"
LEGAL = {(0, 1), (1, 2), (2, 1)}


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the segments of each conversation, which arrive in order: the edits chosen in each, and its tallies."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("start", pa.int32()), ("edits", pa.string()), ("last", pa.bool_()), *((c, pa.int64()) for c in ("cost", "blank", "duplicate", "truncated", "illegal"))])
    out: list[dict] = []
    for conv_id, segments in groupby(_streamed(batches), key=lambda s: s["conv_id"]):
        # Per end state: cost, all edits as a rope, and a chain (earlier chain, start state, edits) of the segments.
        ways = {NOTHING: (0, "", None)}
        tallies, before = [], None
        for s in segments:
            onward: dict = {}
            for start, (cost, rope, chain) in ways.items():
                for end in STATES:
                    edits, more = s["edits"][4 * start + end], s["costs"][4 * start + end]
                    if edits is not None:
                        way = cost + more, joined(rope, edits), (chain, start, edits)
                        old = onward.get(end)
                        if old is None or way[0] < old[0] or way[0] == old[0] and comes_first(way[1], old[1]):
                            onward[end] = way
            ways = onward
            symbols = np.array(s["symbols"])
            roles, faults = np.divmod(symbols, FAULTS)
            pairs = zip([before, *roles[:-1]] if before is not None else roles[:-1], roles if before is not None else roles[1:])
            tallies.append({"place": s["place"], "illegal": sum(p not in LEGAL for p in pairs), **{n: int((faults == f).sum()) for n, f in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}})
            before = roles[-1]
        best = None
        for state, (cost, rope, chain) in ways.items():
            for end, (more, inserted) in INSERTS[state].items():
                if end in COMPLETE:
                    way = cost + more, joined(rope, inserted), chain, inserted
                    if best is None or way[0] < best[0] or way[0] == best[0] and comes_first(way[1], best[1]):
                        best = way
        cost, _, chain, inserted = best
        for i, tally in enumerate(reversed(tallies)):
            chain, start, edits = chain
            out.append({"conv_id": conv_id, "start": start, "edits": edits + inserted if i == 0 else edits, "last": i == 0, "cost": cost if i == 0 else 0, **tally})
        if len(out) > 1000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn that the edits leave or insert: its place, its role where that is new, its mark unless inserted."""
    for batch in batches:
        out = {"conv_id": [], "mark": [], "order": [], "new_role": []}
        for s in batch.to_pylist():
            state, turn, before = s["start"], 0, 0
            for edit in s["edits"]:
                order = PLACES * (s["place"] + turn) + before
                if edit == "D":
                    turn, before = turn + 1, 0
                    continue
                if edit == "K":
                    role = s["symbols"][turn] // FAULTS
                    state = (AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)[role]
                else:
                    state = DUE[state]
                out["conv_id"].append(s["conv_id"])
                out["mark"].append(None if edit == "I" else s["marks"][turn])
                out["order"].append(order)
                out["new_role"].append(None if edit == "K" else ROLES[1] if state == AFTER_USER else ROLES[2])
                turn, before = (turn, before + 1) if edit == "I" else (turn + 1, 0)
        yield pa.record_batch([pa.array(out["conv_id"], batch["conv_id"].type), pa.array(out["mark"], pa.int64()), pa.array(out["order"], pa.int64()), pa.array(out["new_role"], pa.string())], list(out))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in rows of conv_id (long), turn, role and text; further columns are ignored.

    Turns are taken by ``turn`` (nulls first), equal numbers by role and text.  A turn is
    blank without any visible character, duplicate if its role and text came before in the
    conversation, or else truncated if it ends in none of ``.!?``.  Edits are Keep (cost 0),
    Rerole to user or assistant (2), Delete (3; the only one for blank and duplicate turns)
    and Insert an empty user or assistant turn (2); a truncated turn that stays costs 1 more.
    What remains is an optional system turn and then pairs of user and assistant turns, or
    nothing.  Among the cheapest ways, the one whose initials come first in ASCII is taken.

    Returns two tables.  The first has a row per conversation: conv_id, gaps (turn numbers
    missing between its first and last), blank, duplicate, truncated, illegal (neighbouring
    roles other than system-user, user-assistant and assistant-user), cost and audit, the
    edits' initials.  The second has the repaired turns: conv_id, order (ascending within a
    conversation), role and text.  Null roles and texts count as one space, and rows with a
    null conv_id as one conversation.
    """
    turns = _turns(conversations)
    segments = _segments(turns)
    schema = StructType(list(segments.schema.fields)).add("costs", ArrayType(LongType())).add("edits", ArrayType(StringType()))
    solved = staged(segments.mapInArrow(_solve, schema), "segments")
    ordered = solved.drop("marks").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    chosen = staged(ordered.mapInArrow(_choose, f"conv_id long, {CHOSEN}"), "edits")

    numbers = conversations.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "edits"))), lambda e: e["edits"]), "")
    tallies = ("blank", "duplicate", "truncated", "illegal", "cost")
    # The two tables are stacked, not joined: that keeps a null conv_id.
    parts = chosen.groupBy("conv_id").agg(*(F.sum(t).alias(t) for t in tallies), audit.alias("audit")).unionByName(numbers, allowMissingColumns=True)
    summary = parts.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in ("gaps", *tallies, "audit")))

    actions = solved.select("place", "symbols", "marks").join(chosen.select("conv_id", "place", "start", "edits"), "place").mapInArrow(_deal, "conv_id long, mark long, order long, new_role string")
    texts = turns.groupBy("conv_id", "mark").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    found = actions.where("mark is not null").alias("a").join(texts.alias("t"), F.col("a.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("a.mark") == F.col("t.mark")))
    kept = found.select("a.conv_id", "order", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = actions.where("mark is null").select("conv_id", "order", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return summary, kept.unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order: conv_id, sha256.  Texts stream through the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_streamed(batches), key=lambda r: r["conv_id"]):
            digest, between = hashlib.sha256(), ""
            for r in rows:
                digest.update(f"{between}{r['role']}:{r['text']}".encode())
                between = "\n"
            yield pa.record_batch([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "order").mapInArrow(run, "conv_id long, sha256 string")
