"""The conversation tree against a plain tree of dictionaries, and its trie on its own."""

import hashlib
import random
import re

import pytest

from arealens.llm import conversation_trie as C

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations):
    """The rows of all nodes, found by listing the members of every prefix."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        path = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((conv, len(path)))
            if d:
                children.setdefault(path[: d - 1], set()).add(path[:d])

    def below(node):
        leaves, saved = (0, 0) if node in children else (1, 0)
        saved += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for child in children.get(node, ()):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    for node, found in members.items():
        ends = ",".join(str(c) for c, size in sorted(found) if size == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        yield (min(found)[0], len(node), parent, len(found), len(children.get(node, ())), *below(node), hashlib.sha256(ends.encode()).hexdigest())


def nodes(spark, conversations, partitions=3):
    rows = spark.createDataFrame([*conversations.items()], f"conv_id long, turns {C.TURNS}").repartition(partitions)
    return sorted(tuple(r[c] for c in COLUMNS) for r in C.conversation_nodes(rows).collect())


@pytest.mark.parametrize("batch", [5, 100_000])
def test_agrees_with_a_plain_tree(spark, monkeypatch, batch):
    monkeypatch.setattr(C, "BATCH", batch)
    draw = random.Random(batch)  # made-up chats of few different turns, so that many begin alike
    chats = {i: [(draw.choice(["user", "bot"]), draw.choice(["hi", "how are you", "", "no"])) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))] for i in range(150)}
    chats |= {200 + i: chats[3] + [("user", "bye now")] for i in range(40)}
    chats |= {-5: None, 70_000: [(None, None)], 300: [("user", "on and on")] * 70, 301: [("user", "on and on")] * 64 + [("bot", "stop")]}
    assert nodes(spark, chats) == sorted(expected(chats))


def test_empty_and_turnless(spark):
    assert nodes(spark, {}) == []
    assert nodes(spark, {4: [], 2: None}) == sorted(expected({4: [], 2: None}))


def test_exit_node_is_the_last_whole_run_on_the_path():
    draw = random.Random(1)
    trie, stored = C.ZFastTrie(), []
    for i in range(400):
        path = [C.ROOT]
        for _ in range(draw.randint(0, 40)):
            path.append(path[-1] + (b"a" if draw.random() < 0.9 else b"b"))
        trie.insert(i, path, [0] * len(path))
        stored.append(path)
    every = [trie.root, *trie.edges.values()]
    for path in stored:
        fitting = [n.depth for n in every if n.depth < len(path) and n.prefixes[n.depth] == path[n.depth]]
        assert trie.exit_node(path).depth == max(fitting) == len(path) - 1
        longer = [*path, path[-1] + b"c"]
        assert trie.exit_node(longer).depth == len(path) - 1
