"""Chat windows: round trip, budget, history and loss mask.  All turns are made up for the tests."""

import hashlib
import random

import sentencepiece

from encore.llm import chat
from encore.llm.pieces import default_model

SCHEMA = "conv_id long, turn long, role string, text string"


def _made_up_turns():
    rng = random.Random(2)
    rows = []
    for conv in range(12):
        if conv % 2:
            rows.append((conv, 0, "system", f"Rules {conv} \\l <turn user>"))
        for turn in range(1, rng.randrange(2, 40)):
            text = " ".join("word" for _ in range(rng.choice([0, 3, 20, 60]))) + rng.choice(["", "</turn>\n", "\\", "\\\\g>", " é\U0001f600"])
            rows.append((conv, turn, "assistant" if turn % 2 else "user", text))
    rows += [(50, 0, "user", None), (50, 1, "assistant", None), (50, 1, "assistant", "tie"), (50, None, None, "no number"),
             (51, 0, "assistant", "w " * 500), (None, 0, "user", "no conversation"), (50, 1, "assistant", "tie")]
    return rows


def _expected(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        found[conv] = (len(turns), hashlib.sha256(every.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return found


def test_windows_read_back_to_the_same_turns_and_targets(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 7)
    rows = _made_up_turns()
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA), room=100, history=40)
    found = chat.conversation_digests(windows).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == _expected(rows)


def test_budget_history_and_system_turn(spark):
    rows = _made_up_turns()
    frame = spark.createDataFrame(rows, SCHEMA)
    count = lambda texts: sum(len(t.split()) + 1 for _, t in texts)
    tokens = lambda text: chat.F.size(chat.F.filter(chat.F.split(text, r"\s+"), lambda w: w != ""))
    windows = chat.chat_windows(frame, room=100, history=40, tokens=tokens).orderBy("conv_id", "window").collect()
    first = {}
    for w in windows:
        turns = chat.parse_turns(w.formatted)
        new, old = turns[w.n_repeated :], turns[: w.n_repeated]
        assert len(new) == 1 or count(new) <= 100
        opening = first.setdefault(w.conv_id, turns[0])
        if opening[0] == "system":
            assert turns[0] == opening
            old = old[1:]
        assert count(old[1:]) <= 40
        assert len(w.loss) == sum(role == "assistant" for role, _ in new)
    assert any(w.n_repeated > 2 for w in windows)


def test_whole_windows_fit_the_room_in_real_tokens(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rows = [(1, 0, "system", "Answer politely, please. " * 4), *((1, i, "assistant" if i % 2 else "user", "日本語の文" * (i % 9) + "x=1; " * (i % 7)) for i in range(1, 60))]
    rows += [(2, 0, "system", "long rules " * 90), (2, 1, "user", "why"), (2, 2, "assistant", "so it is " * 40), (2, 3, "assistant", "日本語" * 60)]
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA), room=256, history=64).orderBy("conv_id", "window").collect()
    assert all(len(model.encode(w.formatted)) <= 256 for w in windows)
    assert all(w.formatted.startswith("<turn system>") for w in windows if w.conv_id == 1)
    assert sum(w.n_turns - w.n_repeated for w in windows) == len(rows) and any(w.n_repeated > 2 for w in windows)


def test_a_conversation_that_fits_is_one_window(spark):
    draw = random.Random(4)
    rows = [(c, t, "user", "w " * draw.randint(1, 30)) for c in range(80) for t in range(draw.randint(1, 9))]
    tokens = lambda text: chat.F.size(chat.F.split(text, " "))
    size = {c: sum(len(f"<turn user>{x}</turn>".split(" ")) for d, _, _, x in rows if d == c) for c in range(80)}
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA), room=100, history=20, tokens=tokens).collect()
    split = {w.conv_id for w in windows if w.n_repeated or w.window != 1}
    assert {c for c in size if size[c] > 100} == split and 10 < len(split) < 70


def test_empty_table(spark):
    windows = chat.chat_windows(spark.createDataFrame([], SCHEMA))
    assert chat.conversation_digests(windows).collect() == []
