"""Reply trees against a walk from each leaf to its root, and plain conversations read back."""

import random
from hashlib import sha256

from streamkit.llm.reply_trees import as_replies, conversations_of, format_conversation, read_back


def test_best_branches_equal_a_walk_from_every_leaf(spark):
    rng = random.Random(4)
    messages = []  # made-up chat turns
    for tree in range(30):
        for i in range(rng.randint(1, 25)):
            parent = None if i == 0 else tree * 100 + rng.randrange(i)
            messages.append((tree, tree * 100 + i, parent, rng.choice(["user", "assistant"]), f"text {i}", float(rng.randint(0, 3))))
    by_id, answered = {m[1]: m for m in messages}, {m[2] for m in messages}
    expected = {}
    for tree in range(30):
        branches = []
        for m in messages:
            if m[0] == tree and m[1] not in answered:
                path = [m]
                while path[-1][2] is not None:
                    path.append(by_id[path[-1][2]])
                branches.append((-sum(x[5] for x in path), m[1], path[::-1]))
        for rank, (_, _, path) in enumerate(sorted(branches)[:2], 1):
            expected[tree, rank] = format_conversation([(x[3], x[4]) for x in path])[0]
    table = spark.createDataFrame(messages, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    assert {(r["tree_id"], r["branch"]): r["formatted"] for r in conversations_of(table, 2).collect()} == expected


def test_long_conversation_reads_back_in_order(spark):
    # made-up turns, one of them with the template's own control strings
    turns = [(1, i, "assistant" if i % 2 else "user", f"turn {i} <|im_end|>" if i == 7 else f"turn {i}") for i in range(2000)]
    turns += [(2, 0, "user", None), (2, 1, "assistant", "ok"), (None, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in read_back(conversations_of(as_replies(table))).collect()}
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:2000])
    learnt = "".join(text for _, _, role, text in turns[:2000] if role == "assistant")
    assert found[1]["n_turns"] == 2000
    assert found[1]["turns_sha256"] == sha256(said.encode()).hexdigest()
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (len(learnt), sha256(learnt.encode()).hexdigest())
    assert found[2]["n_turns"] == 2 and found[None]["loss_chars"] == 0
