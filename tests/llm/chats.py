"""Synthetic conversations and a reference implementation of their prefix trie."""

import random
from collections import defaultdict
from hashlib import sha256

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_edge_case_turns():
    """Generate turns covering heavy branching, duplicates, branches off one long conversation, nulls and ties."""
    rng, chats = random.Random(0), []
    for _ in range(150):
        chats.append(
            [
                rng.choice(["hi", "hi", "how are you", ""])
                for _ in range(rng.randint(1, 7))
            ]
        )
    long_chat = [generate_text(turn, 3) for turn in range(300)]
    chats += [["hi", "the very same", "chat"]] * 90 + [
        long_chat,
        [generate_text(0, 40_000)],
        [generate_text(0, 40_000), "more"],
    ]
    chats += [
        [*long_chat[:length], "aside"][: length + length % 2]
        for length in range(1, 300, 13)
    ]
    rng.shuffle(chats)
    rows = [
        (3 * i, turn, "ab"[turn % 2], text)
        for i, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]
    rows += [
        (conv_id, None, None, text)
        for conv_id in (-7, 2**40, 1)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        (1, 0, "ab", "c"),
        (1, 0, "a", "bc"),
        (-7, 0, "a", "bc"),
        (-7, 0, "a", "bc"),
        (None, 0, "a", "lost"),
    ]
    rng.shuffle(rows)
    return rows


def group_turns_by_conversation(rows):
    """Map each non-null conversation ID to its (role, text) pairs in turn order."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in chats.items()
    }


def reference_trie(chats):
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, conv_ids in conv_ids_by_prefix.items():
        duplicate_tokens = (
            (len(conv_ids) - 1) * len(split_words(node[-1][1])) if node else 0
        )
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += duplicate_tokens
    for node, conv_ids in conv_ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if chats[conv_id] == node
        )
        yield dict(
            conv_id=conv_ids[0],
            depth=len(node),
            parent_conv_id=conv_ids_by_prefix[node[:-1]][0] if node else None,
            n_convs=len(conv_ids),
            n_children=len(children[node]),
            n_leaves=leaf_counts[node],
            saved_tokens=saved_tokens[node],
            ends_sha256=sha256(terminal_ids.encode()).hexdigest(),
        )
