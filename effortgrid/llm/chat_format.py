"""Role recovery in raw chat transcripts, and canonical rendering of the turns.

Every line of a transcript is an observation of a hidden Markov model whose
states are the roles, each opening a turn or continuing it.  What a line shows
is a speaker marker (``User:``, ``### Assistant``, ``Q:``, an unknown name ...)
and features such as a blank line before it, its length or a question mark.
Viterbi decoding finds the most probable roles of the whole transcript, so a
missing or misleading marker is outvoted by the turns around it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROLES = ("system", "user", "assistant")
MARKERS = {
    "system": "system|instructions?|context|<\\|system\\|>",
    "user": "user|human|you|me|q|question|prompt|customer|client|student|<\\|user\\|>",
    "assistant": "assistant|ai|bot|chatbot|model|gpt|a|answer|response|agent|support|tutor|<\\|assistant\\|>",
}
_ROLE = {role: re.compile(rf"^\s*(?:[#>*\-]+\s*)?\**(?:{names})\**\s*(?:[:>]\**|$)\s*", re.I) for role, names in MARKERS.items()}
_TOKEN = re.compile(r"^\s*<\|(?:im_start\|>)?(system|user|assistant)(?:\|>)?\s*", re.I)
# Markers of question-and-answer sheets; the others name speakers.
_SHEET = re.compile(r"^\s*(?:[#>*\-]+\s*)?\**(?:q|question|prompt|a|answer|response)\b", re.I)
_NAME = re.compile(r"^\s*\**([^\W\d_][\w.'-]{1,20}(?: [^\W\d_][\w.'-]{1,20})?)\**\s*:\s+")

# First role of a transcript, and the next turn's role after each role (rows and columns in the order of ROLES).
START = np.log([0.25, 0.65, 0.10])
NEXT_TURN = np.log([[0.02, 0.93, 0.05], [0.01, 0.04, 0.95], [0.01, 0.95, 0.04]])
# Chance that a turn goes on with another line.
GOES_ON = {"system": 0.4, "user": 0.4, "assistant": 0.65}
# Chance that a turn opens with a marker of its role, of another role or with a name, without any, or with a
# marker of a style that the transcript doesn't use.
OPENS_WITH = {"own": 0.80, "other": 0.01, "name": 0.09, "none": 0.099, "quoted": 0.001}
# Chance that a line inside a turn looks like a marker.
INNER_MARKER = 0.004
# Chance of a feature when a turn opens (by role), and inside a turn.
FEATURES = {
    "question": {"system": 0.05, "user": 0.45, "assistant": 0.15, "inside": 0.12},
    "long": {"system": 0.25, "user": 0.20, "assistant": 0.55, "inside": 0.40},
    "after_blank": {"system": 0.50, "user": 0.50, "assistant": 0.50, "inside": 0.05},
}
LONG_LINE = 200


def _marker(line: str) -> tuple[str, str]:
    """The role or name that ``line`` begins with ("" without a marker), and the rest of the line."""
    if m := _TOKEN.match(line):
        return m[1].lower(), line[m.end() :]
    for role, pattern in _ROLE.items():
        if m := pattern.match(line):
            return role, line[m.end() :]
    if m := _NAME.match(line):
        return f"name {m[1].lower()}", line[m.end() :]
    return "", line


def _in_one_style(lines: list[tuple[str, str, str, int]]) -> list[tuple[str, str, str, int]]:
    """``lines`` (marker, rest, whole line, empty lines before) with the markers of a second style as "quoted".

    A transcript marks its turns either as speakers or as questions and answers; markers of
    the other kind are part of what somebody writes.  The first marker sets the style, or the
    commoner one where the transcript begins without a marker.
    """
    sheet = [bool(_SHEET.match(whole)) for marker, _, whole, _ in lines if marker in ("user", "assistant")]
    if len(set(sheet)) < 2:
        return lines
    style = sheet[0] if lines[0][0] else 2 * sum(sheet) > len(sheet)
    return [("quoted", whole, whole, gap) if marker in ("user", "assistant") and bool(_SHEET.match(whole)) != style else (marker, rest, whole, gap) for marker, rest, whole, gap in lines]


@lru_cache(maxsize=4096)
def _evidence(marker: str, question: bool, long: bool, after_blank: bool) -> np.ndarray:
    """Log probability of a line for each role opening a turn, then for each role continuing one."""
    out = np.zeros(2 * len(ROLES))
    seen = {"question": question, "long": long, "after_blank": after_blank}
    for k, role in enumerate(ROLES):
        kind = "none" if not marker else "quoted" if marker == "quoted" else "name" if marker.startswith("name") else "own" if marker == role else "other"
        out[k] = np.log(OPENS_WITH[kind]) + sum(np.log(FEATURES[f][role] if on else 1 - FEATURES[f][role]) for f, on in seen.items())
        out[k + 3] = np.log(INNER_MARKER if marker not in ("", "quoted") else 1 - INNER_MARKER) + sum(np.log(FEATURES[f]["inside"] if on else 1 - FEATURES[f]["inside"]) for f, on in seen.items())
    return out


def _steps() -> np.ndarray:
    """Log probabilities from every state to every state: open and inner states of each role."""
    steps = np.full((6, 6), -1e9)
    for k, role in enumerate(ROLES):
        for state in (k, k + 3):
            steps[state, :3] = np.log(1 - GOES_ON[role]) + NEXT_TURN[k]
            steps[state, k + 3] = np.log(GOES_ON[role])
    return steps


_STEPS = _steps()


def _viterbi(evidence: list[np.ndarray]) -> list[int]:
    score = np.concatenate([START, np.full(3, -1e9)]) + evidence[0]
    back = []
    for seen in evidence[1:]:
        ways = score[:, None] + _STEPS
        back.append(ways.argmax(0))
        score = ways.max(0) + seen
    state = int(score.argmax())
    path = [state]
    for came in reversed(back):
        state = int(came[state])
        path.append(state)
    return path[::-1]


def recover_turns(transcript: str) -> list[tuple[str, str]]:
    """(role, text) of the turns of ``transcript``, speaker markers removed and empty lines inside a turn kept."""
    lines, blank = [], 0  # blank: empty lines before a line
    for line in re.split(r"\r\n?|\n", transcript):
        if line.strip():
            lines.append((*_marker(line), line, blank))
            blank = 0
        else:
            blank += 1
    if not lines:
        return []
    lines = _in_one_style(lines)

    def decode(names: dict[str, str]) -> list[int]:
        return _viterbi([_evidence(names.get(m, m), rest.rstrip().endswith("?"), len(rest) > LONG_LINE, gap > 0) for m, rest, _, gap in lines])

    path = decode({})
    votes: dict[str, list[int]] = {}
    for (marker, *_), state in zip(lines, path, strict=True):
        if marker.startswith("name") and state < 3:
            votes.setdefault(marker, [0, 0, 0])[state] += 1
    if votes:
        # A name that opens several turns is one speaker: take its most frequent role as a marker.
        path = decode({name: ROLES[int(np.argmax(v))] for name, v in votes.items() if sum(v) > 1})
    turns: list[tuple[str, list[str]]] = []
    for (_, rest, whole, gap), state in zip(lines, path, strict=True):
        if state < 3 or not turns:
            turns.append((ROLES[state % 3], [rest] if rest.strip() else []))
        else:
            turns[-1][1].extend([""] * gap + [whole])
    return [(role, "\n".join(text).strip()) for role, text in turns]


def render(turns: list[tuple[str, str]], template: str = "<|im_start|>{role}\n{text}<|im_end|>\n") -> str:
    """The canonical form of a conversation."""
    return "".join(template.format(role=role, text=text) for role, text in turns)


def format_transcripts(transcripts: DataFrame) -> DataFrame:
    """Recover the turns of every row of ``transcripts`` (conv_id, text).

    Returns conv_id, n_turns, roles (comma-joined, in order), turns (role, text) and chat,
    the canonical rendering.  NULL and blank transcripts have no turns and an empty chat.
    """

    def run(batches):
        for batch in batches:
            turns = [recover_turns(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    pa.array([len(t) for t in turns], pa.int32()),
                    pa.array([",".join(role for role, _ in t) for t in turns], pa.string()),
                    pa.array([[{"role": role, "text": text} for role, text in t] for t in turns], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                    pa.array([render(t) for t in turns], pa.string()),
                ],
                names=["conv_id", "n_turns", "roles", "turns", "chat"],
            )

    return transcripts.select("conv_id", "text").mapInArrow(run, "conv_id long, n_turns int, roles string, turns array<struct<role:string,text:string>>, chat string")
