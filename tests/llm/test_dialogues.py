"""Conversation repair against trying every edit. All turns are made up for these tests."""

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from rancor.llm.dialogue_repair import cheapest_path, parse, repair_dialogues, transcript_digests

GRAMMAR = re.compile(r"(s?(ua)+)?")


def every_repair(initials, faults):
    """(cost, letters, roles) of each valid way to edit the turns, with up to two insertions in one place."""
    inserts = ["", "u", "a", "ua", "au"]
    steps = []
    for initial, fault in zip(initials, faults):
        late = 1 if fault == "t" else 0
        here = [(3, "D", "")]
        if fault not in "bd":
            here += [(late, "K", initial), (2 + late, "R", "u"), (2 + late, "R", "a")]
        steps += [[(2 * len(i), "I" * len(i), i) for i in inserts], here]
    steps.append([(2 * len(i), "I" * len(i), i) for i in inserts])
    for chosen in product(*steps):
        costs, letters, roles = zip(*chosen)
        if GRAMMAR.fullmatch("".join(roles)):
            yield sum(costs), "".join(letters), "".join(roles)


turns = st.lists(st.tuples(st.sampled_from("suat"), st.sampled_from("--tbd")), min_size=1, max_size=4)


@settings(max_examples=60, deadline=None)
@given(turns, st.integers(1, 4))
def test_cheapest_edits_are_found_however_the_turns_are_split(case, size):
    initials, faults = ("".join(x) for x in zip(*case))
    pieces = [parse_all(initials[i:i + size], faults[i:i + size]) for i in range(0, len(case), size)]
    path = cheapest_path(pieces)
    cost, audit, _ = min(every_repair(initials, faults))
    assert (sum(x[1] for x in path), "".join(x[2] for x in path)) == (cost, audit)


def parse_all(initials, faults):
    return [{"entry": entry, "exit": at, "cost": cost, "edits": edits}
            for entry in range(8) for at, (cost, edits) in parse(initials, faults, entry).items()]


ROWS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
    (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 2, "assistant", "It is"), (2, 5, "tool", " \t"),
    (3, None, None, None), (3, 1, "system", "Be kind."), (3, 2, "assistant", "Yes."),
    (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
]


def test_report_and_repaired_turns(spark):
    table = spark.createDataFrame([(*row, "x") for row in ROWS], "conv_id long, turn int, role string, text string, id string")
    repaired, report = repair_dialogues(table)
    found = {row.conv_id: tuple(row)[1:] for row in report.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 2, 7, "KDKD"),
                     3: (0, 1, 0, 0, 2, 3 + 2, "DKIK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    lines = sorted((row.conv_id or 0, tuple(row.place), row.role, row.text) for row in repaired.collect())
    assert [(c, role, text) for c, _, role, text in lines if c == 3] == [
        (3, "system", "Be kind."), (3, "user", ""), (3, "assistant", "Yes.")]
    assert transcript_digests(repaired).count() == 4


def test_one_long_conversation(spark):
    # Every pair has the wrong order, so only the ends need mending.
    n = 5000
    table = spark.range(n).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'assistant', 'user') role", "concat(id, '.') text")
    repaired, report = repair_dialogues(table)
    row = report.first()
    assert (row.illegal, row.cost, row.audit) == (0, 4, "I" + "K" * n + "I")
    assert "".join(r.role[0] for r in repaired.orderBy("place").collect()) == "ua" * (n // 2 + 1)


def test_empty_table(spark):
    repaired, report = repair_dialogues(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.isEmpty() and report.isEmpty() and transcript_digests(repaired).isEmpty()


def test_repeated_rows_count_once(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.")] * 50, "conv_id long, turn long, role string, text string")
    row = repair_dialogues(table)[1].first()
    assert (row.duplicate, row.gaps, row.cost, row.audit) == (49, 0, 49 * 3 + 2, "K" + "D" * 49 + "I")
