"""Rendered conversations against the turns they were made from; all chat turns are made up."""

import hashlib
import os

from tokenizers import Tokenizer

from cartwise.llm import chat


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up turns that look like control strings, or begin and end in the middle of one.
TALKS = {
    1: [("system", "be kind"), ("user", "hi\n"), ("assistant", "\nhello  "), ("user", ""), ("assistant", "é\U0001f600日本")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|><|turn|>user<|text|>x")],
    3: [("assistant", "<"), ("assistant", "\\|x<\\|"), ("assistant", "|>"), ("user", "<|endoftext|>"), ("odd\n<|text|>", "<\\\\|")],
    4: [("user", None), (None, "no role"), ("assistant", None)],
    None: [("user", "who"), ("assistant", "nobody")],
}


def talk_rows():
    rows = [(key, turn, role, text, "clash") for key, turns in TALKS.items() for turn, (role, text) in enumerate(turns)]
    return rows[::-1]


def check(rows):
    assert len(rows) == len(TALKS)
    for row in rows:
        turns = [(role or "", text or "") for role, text in TALKS[row.conv_id]]
        said = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns) and row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert row.loss_chars == len(said) and row.loss_sha256 == sha(said)


def test_turns_and_learned_texts_are_read_back(spark):
    table = spark.createDataFrame(talk_rows(), "conv_id long, turn long, role string, text string, part string")
    whole = chat.format_conversations(table)
    check(chat.conversation_digests(whole).collect())
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0
    # Parts of one turn each give the same tokens and the same text.
    cut = chat.format_conversations(table, characters_at_once=1)
    check(chat.conversation_digests(cut).collect())
    tokens = {}
    for row in sorted(cut.collect(), key=lambda row: row.part):
        tokens.setdefault(row.conv_id, []).extend(row.ids)
    assert tokens == {row.conv_id: row.ids for row in whole.collect()} and cut.count() > whole.count()


def test_learned_tokens_are_those_of_the_assistants_texts(spark):
    table = spark.createDataFrame(talk_rows(), "conv_id long, turn long, role string, text string, part string")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], chat.VOCABULARY))
    for row in chat.format_conversations(table).collect():
        learned = [row.ids[first:end] for first, end in row.learned]
        said = [chat.escape(text) for role, text in TALKS[row.conv_id] if role == "assistant" and text]
        assert learned == [plain.encode(text, add_special_tokens=False).ids for text in said]
        assert row.ids.count(max(row.ids)) == len(TALKS[row.conv_id])  # one end mark a turn


def test_repeated_rows_stay_and_undated_turns_come_first(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table).first().formatted
    assert chat.read_turns(formatted) == [("assistant", "b"), ("user", "a"), ("user", "a")]
