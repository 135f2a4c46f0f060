"""The prefix tree equals one built by listing every beginning of every conversation.
All turns are made up for the tests."""

import hashlib
import re
from collections import defaultdict

from corpus import rng

from clickpaths.llm import conversation_trie
from clickpaths.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_tree(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].add(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [(value is not None, value) for value in row])


def frame(spark, conversations):
    return spark.createDataFrame([(conv_id, place, *turn, "taken") for conv_id, turns in conversations.items()
                                  for place, turn in enumerate(turns)], SCHEMA)


def test_equals_the_plain_tree_over_many_shards(spark, monkeypatch):
    # Every beginning counts as common here, so both ways to find the node above are used.
    monkeypatch.setattr(conversation_trie, "WIDE", 3)
    random = rng()
    say = lambda: (random.choice(["user", "assistant"]), random.choice(["yes", "no  thanks", "", "tell me\tmore"]))
    conversations = {conv_id * 700 - 3000: [say() for _ in range(random.choice([0, 1, 2, 3, 9]))] for conv_id in range(80)}
    conversations |= {10**12 + i: [("user", "hello"), ("assistant", "hello to you")] for i in range(5000)}
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id bigint")
    assert sorted_rows(prefix_tree(frame(spark, conversations), ids).collect()) == sorted_rows(plain_tree(conversations))


def test_long_conversations_that_part_late(spark):
    shared = [("user", f"turn {i}") for i in range(1500)]
    conversations = {1: shared, 2: [*shared, ("user", "one more")], 9000: shared[:1000]}
    assert sorted_rows(prefix_tree(frame(spark, conversations)).collect()) == sorted_rows(plain_tree(conversations))


def test_odd_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 1, "user", "b"), (None, 0, "user", "x"), (2, 0, "", "a"), (2, 5, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    plain = {1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "")]}
    assert sorted_rows(prefix_tree(turns).collect()) == sorted_rows(plain_tree(plain))
    assert prefix_tree(turns.limit(0)).count() == 0
