"""Audit conversations turn by turn and find the cheapest edits that give each a sound structure.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns may be kept, given the role user or assistant, deleted, and inserted without text.

The edits are found in one pass over a conversation. After each turn the pass knows, for each of four
states, the cheapest list of edits so far. Lists that begin alike share their first edits as linked nodes,
so a list costs one node more and not a copy. Of equally cheap lists the one with the smaller letters wins:
jumps back along both lists, with a rolling hash of each prefix, find the first letter that differs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.conversations import text_digests, with_totals_before
from fraudscope.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: States of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state to which a role's first letter leads from each state; other letters lead nowhere.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The role that a turn must be given in each state if it can't keep its own.
MISSING_ROLE = ["user", "user", "assistant", "user"]
SOUND_ENDS = (START, ASSISTANT)
#: Pairs of first letters that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")
WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
#: Edits handed on at a time.
BATCH_EDITS = 50_000


class EditList:
    """A list of edits as its last one, linked to the list before it.

    ``jump`` leads further back, to a length that depends on the list's own length alone: jumps double as
    in binary lifting, with a single link per node.
    """

    __slots__ = ("letter", "role", "cost", "before", "length", "hash", "jump")

    def __init__(self, letter: str = "", role: str | None = None, cost: int = 0, before: EditList | None = None):
        self.letter, self.role, self.cost, self.before = letter, role, cost, before
        if before is None:
            self.length, self.hash, self.jump = 0, 0, self
            return
        self.cost += before.cost
        self.length = before.length + 1
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_PRIME
        far = before.jump
        self.jump = far.jump if before.length - far.length == far.length - far.jump.length else before

    def first(self, length: int) -> EditList:
        """The list's first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.jump if node.jump.length >= length else node.before
        return node

    def edits(self) -> list[EditList]:
        found, node = [], self
        while node.before is not None:
            found.append(node)
            node = node.before
        return found[::-1]


def same_letters(a: EditList, b: EditList) -> bool:
    """Whether two lists of one length read alike. Equal hashes are checked letter by letter, up to a shared node."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.before, b.before
    return True


def reads_before(a: EditList, b: EditList) -> bool:
    """Whether ``a``'s letters come before those of ``b``."""
    common = min(a.length, b.length)
    x, y = a.first(common), b.first(common)
    if same_letters(x, y):
        return a.length < b.length
    while not same_letters(x.before, y.before):
        x, y = (x.before, y.before) if same_letters(x.jump, y.jump) else (x.jump, y.jump)
    return x.letter < y.letter


def _offer(best: list[EditList | None], state: int, found: EditList) -> bool:
    """Take ``found`` as the list for ``state`` if it is cheaper, or as cheap and smaller in letters."""
    held = best[state]
    if held is None or found.cost < held.cost or found.cost == held.cost and reads_before(found, held):
        best[state] = found
        return True
    return False


def _with_inserts(best: list[EditList | None]) -> list[EditList | None]:
    """Let turns be inserted at this place, as long as that makes a state cheaper."""
    changed = True
    while changed:
        changed = False
        for state, held in enumerate(best):
            if held is not None:
                role = MISSING_ROLE[state]
                target = best[NEXT[state][role[0]]]
                if target is None or held.cost + INSERT_COST <= target.cost:
                    changed |= _offer(best, NEXT[state][role[0]], EditList(INSERT, role, INSERT_COST, held))
    return best


def after_turn(best: list[EditList | None], role: str, fault: str | None) -> list[EditList | None]:
    """The cheapest lists per state after one more turn."""
    following: list[EditList | None] = [None] * 4
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state, held in enumerate(best):
        if held is None:
            continue
        _offer(following, state, EditList(DELETE, None, DELETE_COST, held))
        if fault in (None, "truncated"):
            if role[:1] in NEXT[state]:
                _offer(following, NEXT[state][role[:1]], EditList(KEEP, role, extra, held))
            given = MISSING_ROLE[state]
            _offer(following, NEXT[state][given[0]], EditList(REROLE, given, REROLE_COST + extra, held))
    return _with_inserts(following)


def no_turns() -> list[EditList | None]:
    return _with_inserts([EditList(), None, None, None])


def cheapest(best: list[EditList | None]) -> EditList:
    start, end = (best[state] for state in SOUND_ENDS)
    if start is None or end is None:
        return start or end
    return end if end.cost < start.cost or end.cost == start.cost and reads_before(end, start) else start


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order, each with its ``position`` from 0 and its first ``fault``, stored.

    A turn is ``blank`` without a character other than white space, a ``duplicate`` if its role and text
    came earlier in the conversation, and ``truncated`` if it ends without ``.``, ``!`` or ``?``.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = stored(with_totals_before(filled, {"position": F.lit(1).cast("long")}, ties=["role", "text"]), "ordered-turns")
    said = rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("position").alias("position"))
    new = said.select("conv_id", "position", F.lit(True).alias("new"))
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("new").isNull(), "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.join(new, ["conv_id", "position"], "left").withColumn("fault", fault).drop("new")


def repair_edits(turns: DataFrame) -> DataFrame:
    """``(conv_id, step, edit, role, cost, position, fault, illegal)``: each conversation's edits in order.

    ``turns`` come from ``with_faults``. ``edit`` is K (keep), R (new role), D (delete) or I (insert), and
    ``role`` the one the turn has afterwards. Keeping is free, a new role or an inserted turn costs 3 and a
    deletion 4; a truncated turn that stays costs 3 more, blank and duplicate ones must go. Of equally cheap
    edits the smallest letters win. ``illegal`` marks turns whose role may not follow the one before.

    A conversation passes through one task, with a few bytes per turn and no text.
    """

    def edits_of(conv_id: int, best: list[EditList | None], seen: list[tuple]) -> list[dict]:
        rows, waiting = [], iter(enumerate(seen))
        for step, edit in enumerate(cheapest(best).edits()):
            position, (fault, illegal) = (None, (None, False)) if edit.letter == INSERT else next(waiting)
            rows.append({"conv_id": conv_id, "step": step, "edit": edit.letter, "role": edit.role, "cost": edit.cost - edit.before.cost, "position": position, "fault": fault, "illegal": illegal})
        return rows

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best, seen, last, done = None, no_turns(), [], None, []
        for batch in batches:
            for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
                if conv_id != current:
                    done += edits_of(current, best, seen)
                    current, best, seen, last = conv_id, no_turns(), [], None
                seen.append((fault, last is not None and last[:1] + role[:1] not in LEGAL_PAIRS))
                best, last = after_turn(best, role, fault), role
                if len(done) >= BATCH_EDITS:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
        yield pa.RecordBatch.from_pylist(done + edits_of(current, best, seen), schema)

    whole, text = pa.int64(), pa.string()
    schema = pa.schema({"conv_id": whole, "step": whole, "edit": text, "role": text, "cost": whole, "position": whole, "fault": text, "illegal": pa.bool_()})
    rows = turns.select(F.col("conv_id").cast("long"), "position", "role", "fault")
    # With a stated number Spark doesn't join partitions whose bytes are few but whose turns are many.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "position")
    return in_order.drop("position").mapInArrow(
        audit, "conv_id long, step long, edit string, role string, cost long, position long, fault string, illegal boolean"
    )


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, step, role, text)``: the conversations after their edits; inserted turns have no text."""
    kept = edits.where(F.col("edit") != DELETE).select("conv_id", "step", "role", "position")
    texts = turns.select("conv_id", "position", "text")
    return kept.join(texts, ["conv_id", "position"], "left").select("conv_id", "step", "role", F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for every ``conv_id`` of ``conversations``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, nulls first; those with
    the same number by role and text. Null roles and texts are empty. ``gaps`` counts the missing turn
    numbers between the first and the last. A conversation without turns has zeros, no edits and the digest
    of an empty text. Rows without ``conv_id`` are left out, and other columns are not read.
    """
    faulty = with_faults(turns)
    edits = stored(repair_edits(faulty), "edits")
    numbers = faulty.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    letters = F.transform(F.array_sort(F.collect_list(F.struct("step", "edit"))), lambda e: e["edit"])
    counts = edits.groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(letters, "").alias("audit"),
    )
    lines = repaired_turns(faulty, edits).withColumn("repaired", F.concat("role", F.lit(":"), "text"))
    digests = text_digests(lines, "step", ["repaired"], separator="\n").drop("repaired_chars")
    asked = conversations.select("conv_id").dropna().distinct()
    found = asked.join(numbers, "conv_id", "left").join(counts, "conv_id", "left").join(digests, "conv_id", "left")
    found = found.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).fillna("", ["audit"])
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest.alias("repaired_sha256"))
