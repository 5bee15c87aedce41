"""Conversation repair against an exhaustive search for the cheapest edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from crashlake.llm.conversation_repair import repair_conversations, report_conversations
from crashlake.llm.edit_paths import Repair

PROPER = re.compile(r"(s?(ua)+)?")


def cheapest(messages):
    """Cost, edits and resulting roles of the best repair, by trying all edits; messages are (role, must go, truncated)."""
    @lru_cache(None)
    def best(k, roles, inserted):
        tail = roles[-1:]
        found = [(0, "", "")] if k == len(messages) and tail in ("", "a") else []
        following = "a" if tail == "u" else "u"
        steps = [("I", k, following, 2, inserted + 1)] if inserted < 2 else []
        if k < len(messages):
            role, must_go, truncated = messages[k]
            steps.append(("D", k + 1, "", 3, 0))
            if not must_go:
                steps.append(("R", k + 1, following, 2 + truncated, 0))
                if role[:1] == following or role[:1] == "s" and not roles:
                    steps.append(("K", k + 1, role[:1], truncated, 0))
        for edit, after, role, cost, more in steps:
            rest = best(after, (roles + role)[-1:], more)
            if rest:
                found.append((cost + rest[0], edit + rest[1], role + rest[2]))
        return min(found, default=None)

    return best(0, "", 0)


def _invented(choose):
    """Made-up messages: role, whether it must go, whether it is truncated."""
    roles = ["user", "user", "assistant", "assistant", "system", "tool", " ", ""]
    return tuple((choose.choice(roles), choose.random() < 0.15, choose.random() < 0.2) for _ in range(choose.randint(0, 8)))


def test_edits_are_the_cheapest_and_first():
    choose = random.Random(3)
    for number in range(1500):
        messages = _invented(choose)
        repair = Repair(waiting=choose.choice([2, 1000]))
        found = [edit for k, m in enumerate(messages) for edit in repair.add(m[0], str(k), m[1], m[2])] + list(repair.finish())
        cost, edits, roles = cheapest(messages)
        assert (repair.cost, "".join(e for e, _, _ in found)) == (cost, edits), messages
        assert "".join(role[0] for _, role, _ in found if role) == roles and PROPER.fullmatch(roles)


def test_reports_and_repaired_messages(spark):
    # Made-up chat turns: gaps, nulls, repeats, blanks and cut-off texts.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"),
        (2, None, None, "What?"), (2, 3, "assistant", None), (2, 2, "user", " \n"), (3, 7, "assistant", "Yes. "),
        (None, 1, "user", "Why?"), (None, 2, "assistant", "So."), (4, None, "user", "A."), (4, None, "assistant", "B."),
    ]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    table = table.withColumn("fault", F.lit("clash")).withColumn("key", F.lit(9))
    found = {row[0]: tuple(row)[1:] for row in report_conversations(table).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", digest("system:Be kind.", "user:Hi!", "assistant:Hello")),
        2: (0, 2, 0, 0, 1, 9, "DDD", digest()),
        3: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Yes. ")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Why?", "assistant:So.")),
        4: (0, 0, 0, 0, 0, 4, "IKKI", digest("user:", "assistant:B.", "user:A.", "assistant:")),
    }
    messages = repair_conversations(table).where("conv_id IN (1, 3)").orderBy("conv_id", "place").collect()
    assert [tuple(m) for m in messages] == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hi!"), (1, 2, "K", "assistant", "Hello"),
        (3, 0, "I", "user", ""), (3, 1, "K", "assistant", "Yes. "),
    ]
    assert report_conversations(table.limit(0)).count() == 0
