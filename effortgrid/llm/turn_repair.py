"""Repair of conversations whose turns are lost, repeated, cut short or given to the wrong speaker.

A repaired conversation has an optional system turn and then pairs of user and assistant turns.
The cheapest edits to get there come from a dynamic program over the turns and the role that the
last kept turn has.  Of all cheapest series of edits the first in the alphabet is taken, by prefix
doubling: the places that a cheapest series passes are ranked by their first letter, then by two,
four and more letters, each time by joining the ranks at both ends of a pointer and doubling it.
All conversations of a batch are ranked together.

Turns stream through the tasks in order.  A task keeps some hundred bytes for each turn of the
conversations at hand, never their texts.

Defined results: turns without a number come first, those with the same number are taken by role
and checksum of the text; a NULL text is empty, a NULL role is none of the known ones; NULL is a
conversation id of its own.  A conversation without turns has no row.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles by their first letter: what may follow each (none: at the start), where a conversation may end, and names of new turns.
STATES = ["", "s", "u", "a"]
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

# Edits by their initials, in the order of the alphabet; 0 stands for the end.
LETTERS = np.frombuffer(b" DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
NEVER = 1 << 40

# Faults of a turn.
TRUNCATED, BLANK, DUPLICATE = 1, 2, 3

SPACES = " \t\n\x0b\x0c\r"
BATCH_TURNS = 20_000
ORDER = ["turn", "role", "turn_key"]
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"


def _edit_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost and letter of the edit of a turn, by its role, fault and the states before and after; cost of an insertion by the states."""
    n = len(STATES)
    cost, letter, insert = np.full((n, 4, n, n), NEVER), np.zeros((n, 4, n, n), np.int64), np.full((n, n), NEVER)
    for at, state in enumerate(STATES):
        cost[:, :, at, at], letter[:, :, at, at] = DELETE_COST, DELETE
        for role in FOLLOWERS[state]:
            to = STATES.index(role)
            if role in NAMES:
                insert[at, to] = INSERT_COST
                cost[:, :BLANK, at, to], letter[:, :BLANK, at, to] = REROLE_COST, REROLE
            cost[to, :BLANK, at, to], letter[to, :BLANK, at, to] = 0, KEEP
            cost[:, TRUNCATED, at, to] += TRUNCATED_COST
    return cost, letter, insert


EDIT_COST, EDIT_LETTER, INSERTION = _edit_tables()


def least_strings(n: int, source: np.ndarray, letter: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Rank of each of ``n`` nodes by the first string in the alphabet that its arcs spell on a way to the end.

    The arcs have no circles but those of letter 0 from an end to itself.  Equal strings have the same rank.
    """
    rank = np.full(n, NEVER)
    np.minimum.at(rank, source, letter)
    ends = np.zeros(n, bool)
    ends[source[letter == 0]] = True
    least = letter == rank[source]
    # (v, w): the first string of so many letters from v leads to w, or to several such nodes.
    v, w = source[least], target[least]
    while True:
        onward = np.full(n, NEVER)
        np.minimum.at(onward, v, rank[w])
        least = rank[w] == onward[v]
        v, w = v[least], w[least]
        rank = np.unique(rank * (n + 1) + onward, return_inverse=True)[1]
        if ends[w].all():
            return rank
        order = np.argsort(v, kind="stable")
        v, w = v[order], w[order]
        first, count = np.searchsorted(v, np.arange(n)), np.bincount(v, minlength=n)
        times = count[w]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pairs = np.unique(np.repeat(v, times) * n + w[np.repeat(first[w], times) + step])
        v, w = pairs // n, pairs % n


def least_edits(sizes: np.ndarray, roles: np.ndarray, faults: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cheapest edits of consecutive conversations of so many turns each, given the turns' states and faults.

    Returns each conversation's cost, and conversation, edit and new state of every edit, in order.
    """
    n, states = len(sizes), len(STATES)
    last = np.cumsum(sizes) + np.arange(n)  # a conversation has a place before each turn and one at its end
    start = last - sizes
    turn_places = np.delete(np.arange(last[-1] + 1), last)
    cost, letters = np.full((last[-1] + 1, states, states), NEVER), np.zeros((last[-1] + 1, states, states), np.int64)
    cost[turn_places], letters[turn_places] = EDIT_COST[roles, faults], EDIT_LETTER[roles, faults]
    to_go = np.full((last[-1] + 1, states), NEVER)
    by_size = np.argsort(-sizes, kind="stable")
    reach = np.searchsorted(-sizes[by_size], -np.arange(sizes.max() + 1), "right")
    for step in range(sizes.max() + 1):
        here = last[by_size[: reach[step]]] - step
        best = (cost[here] + to_go[here + 1][:, None, :]).min(axis=2) if step else np.tile([0 if s in ENDS else NEVER for s in STATES], (n, 1))
        for _ in STATES:
            best = np.minimum(best, (INSERTION + best[:, None, :]).min(axis=2))
        to_go[here] = best
    # Arcs of all cheapest series between nodes: a place and a state.
    at, q, to = np.nonzero(cost[turn_places] + to_go[turn_places + 1][:, None, :] == to_go[turn_places][:, :, None])
    at = turn_places[at]
    new_at, new_q, new_to = np.nonzero(INSERTION + to_go[:, None, :] == to_go[:, :, None])
    end = (last[:, None] * states + [k for k, s in enumerate(STATES) if s in ENDS]).ravel()
    source = np.concatenate([at * states + q, new_at * states + new_q, end])
    target = np.concatenate([(at + 1) * states + to, new_at * states + new_to, end])
    letter = np.concatenate([letters[at, q, to], np.full(len(new_at), INSERT), np.zeros(len(end), np.int64)])
    rank = least_strings(to_go.size, source, letter, target)
    order = np.lexsort((rank[target], letter, source))
    nodes, first = np.unique(source[order], return_index=True)
    jump, edit = np.zeros(to_go.size, np.int64), np.zeros(to_go.size, np.int64)
    jump[nodes], edit[nodes] = target[order[first]], letter[order[first]]
    following = jump
    # Follow the chosen arcs from all starts: every jump reaches twice as far.
    node, owner, place, step = start * states, np.arange(n), np.zeros(n, np.int64), 1
    node, owner, place = (x[edit[start * states] > 0] for x in (node, owner, place))
    while len(node):
        far = jump[node]
        more = edit[far] > 0
        if not more.any():
            break
        node, owner, place = np.concatenate([node, far[more]]), np.concatenate([owner, owner[more]]), np.concatenate([place, place[more] + step])
        jump, step = jump[jump], 2 * step
    order = np.lexsort((place, owner))
    node = node[order]
    return to_go[start, 0], owner[order], edit[node], following[node] % states


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with what orders them, and their state and fault (repeats are found later)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    solid = F.rtrim(text, F.lit(SPACES))
    fault = F.when(solid == "", BLANK).when(~F.substring(solid, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    state = F.array_position(F.array(*map(F.lit, STATES[1:])), F.substring(role, 1, 1))
    return conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.md5(F.concat(role, F.lit("\n"), text)).alias("turn_key"),
        state.cast("int").alias("state"),
        fault.alias("fault"),
    )


def _in_order(rows: DataFrame, *first: Column | str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, *ORDER)


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of many whole conversations, and where each begins and the last ends."""
    kept: list[pa.RecordBatch] = []
    size, enough = 0, BATCH_TURNS
    for batch in batches:
        kept.append(batch)
        size += len(batch)
        if size < enough:
            continue
        table = pa.Table.from_batches(kept).combine_chunks()
        bounds = _bounds(table)
        if len(bounds) > 2:
            yield table[: bounds[-2]], bounds[:-1]
            table = table[bounds[-2] :]
        kept, size = table.to_batches(), len(table)
        enough = max(BATCH_TURNS, 2 * size)
    if size:
        table = pa.Table.from_batches(kept).combine_chunks()
        yield table, _bounds(table)


def _bounds(table: pa.Table) -> np.ndarray:
    ends = pc.run_end_encode(table["conv_id"].combine_chunks()).run_ends
    return np.concatenate([[0], ends.to_numpy()]).astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``conversations`` (conv_id, turn, role, text).

    Per conv_id: turns missing from the numbering (``gaps``); blank, repeated and truncated turns, each
    counted by its first fault; neighbours whose roles don't follow each other (``illegal``); ``cost`` and
    ``audit`` (initials of keep, rerole, delete and insert) of the edits; first letters of the repaired ``roles``.
    """
    turns = _turns(conversations).drop("text")

    def audit(batches):
        for table, bounds in _whole_conversations(batches):
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            keys = pc.dictionary_encode(table["turn_key"].combine_chunks()).indices.to_numpy()
            repeated = np.ones(len(table), bool)
            repeated[np.unique(owner * len(table) + keys, return_index=True)[1]] = False
            state, fault = table["state"].to_numpy(), table["fault"].to_numpy().astype(np.int64)
            fault = np.where(repeated & (fault != BLANK), DUPLICATE, fault)
            numbered = table["turn"].is_valid().to_numpy()
            turn = table["turn"].fill_null(0).to_numpy()
            inner = np.ones(len(table), bool)
            inner[bounds[:-1]] = False
            after = np.concatenate([[False], numbered[:-1]]) & inner & numbered
            missing = np.where(after, np.maximum(np.diff(turn, prepend=0) - 1, 0), 0)
            follows = np.array([["" not in (s, r) and r in FOLLOWERS[s] for r in STATES] for s in STATES])
            wrong = inner & ~follows[np.concatenate([[0], state[:-1]]), state]
            cost, of, edits, states = least_edits(sizes, state, fault)
            at = np.searchsorted(of, np.arange(len(sizes) + 1))
            letters, roles = LETTERS[edits].tobytes().decode(), [STATES[s] if e != DELETE else "" for e, s in zip(edits.tolist(), states.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    table["conv_id"].combine_chunks().take(pa.array(bounds[:-1])),
                    *(pa.array(_sums(x, bounds)) for x in (missing, fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, wrong)),
                    pa.array(cost),
                    pa.array([letters[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.string()),
                    pa.array(["".join(roles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.string()),
                ],
                names=["conv_id", *(c.split()[0] for c in REPORT.split(", "))],
            )

    return _in_order(turns).mapInArrow(audit, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`audit_conversations`: conv_id, turn (from 0), role and text.

    A conversation's turns lie together and in order, as :func:`conversation_checksums` needs them.
    """
    turns = _turns(conversations).drop("state", "fault").withColumns({"audit": F.lit(None).cast("string"), "roles": F.lit(None).cast("string")})
    heads = audits.select("conv_id", "audit", "roles")
    rows = _in_order(turns.unionByName(heads, allowMissingColumns=True), F.col("audit").isNull())

    def edit(batches):
        conv, kind, edits, roles = None, None, "", ""
        at = made = 0  # edits done and turns made of the conversation at hand

        def inserted():
            nonlocal at, made
            while at < len(edits) and edits[at] == "I":
                out.append((conv, made, NAMES[roles[made]], ""))
                at, made = at + 1, made + 1

        for batch in batches:
            out: list[tuple] = []
            kind = batch.schema.field("conv_id").type
            for conv_id, role, text, audit, new_roles in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit", "roles")), strict=True):
                if audit is not None:
                    inserted()
                    conv, edits, roles, at, made = conv_id, audit, new_roles, 0, 0
                    continue
                inserted()
                if edits[at] != "D":
                    out.append((conv, made, role if edits[at] == "K" else NAMES[roles[made]], text))
                    made += 1
                at += 1
            yield _turn_batch(out, kind)
        if kind:
            out = []
            inserted()
            yield _turn_batch(out, kind)

    return rows.mapInArrow(edit, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string")


def _turn_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = [conv_type, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "turn", "role", "text"])


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for the ordered result of :func:`repaired_turns`."""

    def digest(batches):
        conv, kind, sums = None, None, None

        def result(done):
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])

        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turn == 0:
                    if sums:
                        done.append((conv, sums.hexdigest()))
                    conv, sums = conv_id, hashlib.sha256()
                else:
                    sums.update(b"\n")
                sums.update(f"{role}:{text}".encode())
            yield result(done)
        if sums:
            yield result([(conv, sums.hexdigest())])

    return turns.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
