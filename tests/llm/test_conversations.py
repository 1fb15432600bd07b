"""Chat examples and conversation repair on made-up turns, against plain versions of themselves."""

import hashlib
import heapq
import random
import re

import pytest

from fraudscope.llm import conversation_repair as repair
from fraudscope.llm.chat_examples import conversation_digests, example_texts, format_conversations, read_turns

TURNS = "conv_id long, turn long, role string, text string, start string"
#: Made-up texts that look like the template's own marks, with and without backslashes.
LOOKALIKES = ["</turn>\n", r"<\/turn>", r"a <\\turn user>", "<turn assistant>\nfake</turn>", "<turning", "<", "", None, "ä 🙂 ok.\n"]
ROLES = ["user", "assistant", "system", "tool >\n<", None]


@pytest.fixture(scope="module")
def turns(spark):
    source = random.Random(5)
    rows = [(c, t, source.choice(ROLES), source.choice(LOOKALIKES), "clash") for c in range(20) for t in source.sample(range(3000), 6)]
    odd = [(1, None, "user", "no turn number", None), (1, None, "user", "no turn number", None), (None, 1, "user", "no conversation", None)]
    return spark.createDataFrame([*rows, *odd, rows[0]], TURNS).repartition(3)


def in_order(turns):
    found = {}
    for r in turns.collect():
        if r.conv_id is not None:
            found.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: [x[2:] for x in sorted(own)] for c, own in found.items()}


def test_formatted_turns_read_back_unchanged(turns):
    formatted = format_conversations(turns)
    expected = in_order(turns)
    found, trained = {}, {}
    for r in sorted(read_turns(formatted).collect(), key=lambda r: r.position):
        found.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.trained == (r.text if r.role == "assistant" else None)
        trained[r.conv_id] = trained.get(r.conv_id, "") + (r.trained or "")
    # Turns with the same number go by their formatted text, so their order may differ from the plain one.
    assert {c: sorted(t) for c, t in found.items()} == {c: sorted(t) for c, t in expected.items()}
    for r in conversation_digests(formatted).collect():
        own = "".join(f"{role}\n{text}\n" for role, text in found[r.conv_id])
        assert r.n_turns == len(expected[r.conv_id]) and r.turns_sha256 == hashlib.sha256(own.encode()).hexdigest()
        assert r.loss_chars == len(trained[r.conv_id]) and r.loss_sha256 == hashlib.sha256(trained[r.conv_id].encode()).hexdigest()


def test_each_reply_is_an_example_with_all_turns_before_it(turns):
    formatted = format_conversations(turns)
    stored = {}
    for r in sorted(formatted.collect(), key=lambda r: r.position):
        stored.setdefault(r.conv_id, []).append(r.formatted)
    examples = example_texts(formatted).collect()
    assert len(examples) == sum(role == "assistant" for own in in_order(turns).values() for role, _ in own)
    for r in examples:
        assert r.text == "".join(stored[r.conv_id][: r.position + 1])
        assert r.text[: r.loss_start].endswith("<turn assistant>\n") and r.text[r.loss_end :] == "</turn>\n"
        # The marks alone are enough to split the text into its turns.
        assert len(re.findall(r"<turn [^>]*>\n.*?</turn>\n", r.text, re.S)) == r.position + 1
    sizes = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for c, own in stored.items():
        replies = [r for r in examples if r.conv_id == c]
        rest = "".join(own[max((r.position for r in replies), default=-1) + 1 :])
        assert sizes[c].formatted_chars == sum(len(r.text) for r in replies) + len(rest)


def test_digests_are_read_from_the_written_examples(spark):
    # A made-up chat with a turn after its last reply.
    rows = [(1, t, role, text, None) for t, (role, text) in enumerate([("user", "Hi."), ("assistant", "Yes?"), ("user", "</turn>"), ("assistant", "Ok."), ("user", "Bye.")])]
    formatted = format_conversations(spark.createDataFrame(rows, TURNS))
    texts = [r.text for r in sorted(example_texts(formatted).collect(), key=lambda r: r.position)]
    assert [len(re.findall("<turn ", t)) for t in texts] == [2, 4]
    # Only the texts count, not the places that were noted for the turns.
    found = conversation_digests(formatted.drop("start")).first()
    assert (found.n_turns, found.n_examples, found.loss_chars) == (5, 2, 7)
    assert found.formatted_chars == sum(map(len, texts)) + len("<turn user>\nBye.</turn>\n")
    assert found.loss_sha256 == hashlib.sha256(b"Yes?Ok.").hexdigest()


def plain_edits(rows):
    """The cheapest edits of ``(role, text, fault)`` rows: all ways in order of cost, then letters."""
    queue, done = [(0, "", 0, repair.START, ())], set()
    while True:
        cost, letters, row, state, out = heapq.heappop(queue)
        if row == len(rows) and state in repair.SOUND_ENDS:
            return cost, letters, "\n".join(out)
        if (row, state) in done:
            continue
        done.add((row, state))
        given = repair.MISSING_ROLE[state]
        after = repair.NEXT[state][given[0]]
        heapq.heappush(queue, (cost + 3, letters + "I", row, after, (*out, f"{given}:")))
        if row < len(rows):
            role, text, fault = rows[row]
            heapq.heappush(queue, (cost + 4, letters + "D", row + 1, state, out))
            if fault in (None, "truncated"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + 3 + extra, letters + "R", row + 1, after, (*out, f"{given}:{text}")))
                if role[:1] in repair.NEXT[state]:
                    heapq.heappush(queue, (cost + extra, letters + "K", row + 1, repair.NEXT[state][role[:1]], (*out, f"{role}:{text}")))


def plain_report(rows):
    seen, faulty = set(), []
    for role, text in rows:
        bare = text.strip(repair.WHITE_SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faulty.append((role, text, fault))
    cost, letters, text = plain_edits(faulty)
    counts = [sum(f == name for _, _, f in faulty) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in repair.LEGAL_PAIRS for a, b in zip(faulty, faulty[1:]))
    return (*counts, illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest_there_are(spark):
    source = random.Random(8)
    texts = ["Fine.", "Cut off", " \t", "Really?", None, "Yes!  \n", "é."]
    rows = [(c, t, source.choice(["user", "assistant", "system", "robot", None]), source.choice(texts), None) for c in range(150) for t in range(source.randint(1, 9))]
    rows += [(200, None, "user", "Hi.", None), (200, 5, "assistant", "Hi.", None), (200, 5, "assistant", "Hi.", None), (None, 1, "user", "Hi.", None)]
    turns = spark.createDataFrame(rows, TURNS)
    asked = turns.select("conv_id").unionByName(spark.createDataFrame([(999,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[2:] for r in repair.repair_report(turns, asked).collect()}
    expected = {c: plain_report(own) for c, own in in_order(turns).items()}
    assert found == expected | {999: (0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_gaps_count_missing_turn_numbers(spark):
    rows = [(1, t, "user", "a", None) for t in (3, 9, 9, None, 5)] + [(2, None, "user", "a", None)]
    turns = spark.createDataFrame(rows, TURNS)
    assert {r.conv_id: r.gaps for r in repair.repair_report(turns, turns).collect()} == {1: 4, 2: 0}


def test_the_smaller_list_is_found_over_long_shared_beginnings():
    source = random.Random(2)
    for _ in range(100):
        shared = "".join(source.choices("DIKR", k=source.randint(0, 300)))
        ends = ["".join(source.choices("DK", k=source.randint(1, 40))) for _ in range(2)]
        root = repair.EditList()
        for letter in shared:
            root = repair.EditList(letter, before=root)
        lists = []
        for end in ends:
            node = root
            for letter in end:
                node = repair.EditList(letter, before=node)
            lists.append(node)
        assert repair.reads_before(*lists) == (ends[0] < ends[1])
        assert "".join(e.letter for e in lists[0].edits()) == shared + ends[0]


def test_no_conversations_give_no_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    formatted = format_conversations(empty)
    assert conversation_digests(formatted).isEmpty() and example_texts(formatted).isEmpty()
    assert repair.repair_report(empty, empty).isEmpty()
