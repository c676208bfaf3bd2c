"""The conversation trie against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm import prefix_trie
from tillroll.llm.prefix_trie import ConversationTrie, ZFastTrie, digest_of_ends

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(rows, more=()):
    """Every prefix with its figures, by its turns."""
    conversations = defaultdict(list, {c: [] for c in more})
    for conversation, turn, role, text in rows:
        if conversation is not None:
            conversations[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    below = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    found = {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaves = sum(found[q][5] for q in below[prefix]) or 1
        ends = ",".join(str(c) for c in members[prefix] if len(paths[c]) == len(prefix))
        found[prefix] = (members[prefix][0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(members[prefix]), len(below[prefix]), leaves,
                         own + sum(found[q][6] for q in below[prefix]), ends)
    return sorted(found.values(), key=str)


def found(trie):
    ends = defaultdict(list)
    for r in sorted(trie.ends().collect()):
        ends[r.key, r.check].append(str(r.conv_id))
    digests = {(r.key, r.check): r.digest for r in digest_of_ends(trie.ends()).collect()}
    assert digests == {k: hashlib.sha256(",".join(ids).encode()).hexdigest() for k, ids in ends.items()}
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, ",".join(ends[r.key, r.check]))
                   for r in trie.nodes().collect()), key=str)


def made_up_turns(rng, conversations, longest):
    rows = []
    for c in rng.sample(range(10 * conversations), conversations):
        size = rng.randrange(1, longest) if rng.random() < 0.8 else 2
        rows += [(c, t, rng.choice(["user", "bot"]) if t % 7 == 6 else "user", rng.choice(["hi", "hé", ""]) if t % 3 == 0 else "so") for t in range(size)]
    return rows


@pytest.mark.parametrize("most_turns", [40, 200_000])
def test_matches_a_dictionary_of_prefixes(spark, monkeypatch, most_turns):
    monkeypatch.setattr(prefix_trie, "MOST_TURNS", most_turns)
    rng = random.Random(most_turns)
    rows = made_up_turns(rng, 150, 40)
    rng.shuffle(rows)
    rows += [(5_000, None, None, None), (5_000, None, "a", "b"), (5_000, 1, "a", None), (5_000, 1, "a", None), (None, 1, "x", "y"), (5_001, -1, "é" * 3, "long " * 30_000)]
    more = [5_000, 6_000, 6_001, None]
    trie = ConversationTrie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in more], "conv_id long"))
    assert found(trie) == brute_force(rows, [c for c in more if c is not None])


def test_exit_nodes():
    """Each conversation leaves the trie where it stops sharing turns with all before."""
    rng = random.Random(4)
    for _ in range(300):
        trie, seen = ZFastTrie(), {()}
        for number in range(30):
            turns = tuple(rng.choice("ab") if i % 4 == 0 else "c" for i in range(rng.randrange(30)))
            path = [(hash(turns[:d]), d) if d else (0, 0) for d in range(len(turns) + 1)]
            node, shared = trie.exit(path)
            assert shared == max(d for d in range(len(turns) + 1) if turns[:d] in seen)
            assert node.low < shared <= node.high
            trie.insert(number, path, [1] * len(path))
            seen |= {turns[:d] for d in range(len(turns) + 1)}


def test_no_conversations(spark):
    trie = ConversationTrie(spark.createDataFrame([], TURNS))
    assert trie.nodes().count() == 0 and digest_of_ends(trie.ends()).count() == 0
