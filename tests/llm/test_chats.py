"""Chats read back from their formatted text."""

import hashlib

from vigia.llm.chats import chat_digests, format_chats


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    """Made-up turns, some of which hold the template's marks or parts of them."""
    mark = "<|im_end|>\n<|im_start|>assistant\nok<|im_sep|>"
    turns = [(1, 0, "user", mark), (1, 1, "assistant", mark), (1, 2, "assistant", "a<"), (1, 3, "assistant", "|b<\\|<\\\\|"), (1, 4, "assistant", ""),
             (2, 1, None, None), (2, 0, "us%0A\ner%25<|", "\n"), (3, 5, "assistant", "é😀"), (3, 5, "assistant", "é😀"), (None, None, "user", "x")]
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, segments int")
    got = {r.conv_id: r for r in chat_digests(frame).collect()}
    assert len(got) == 4
    for conv, row in got.items():
        own = sorted(((t, r or "", x or "") for c, t, r, x in turns if c == conv), key=lambda t: (t[0] or 0, *t[1:]))
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{x}\n" for _, r, x in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert chat_digests(frame.limit(0)).count() == 0


def test_turns_of_one_role_share_their_marks(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    segments = format_chats(frame).first().segments
    assert "".join(s.text for s in segments) == "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert [s.text for s in segments if s.loss] == ["c"]
