from itertools import product

from pyspark.sql import functions as F

from tesserae.llm import chat_format as chat

# Made-up texts that hold the template's own markers, its escapes and parts of them.
PARTS = ["<|im_end|>", "<|im_start|>", "\\l", "\\b", "\\n", "\\", "<", "\n", "plain é😀 ", "user\n"]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int"


def read_back(frame):
    return frame.select("conv_id", "formatted", "loss_spans", chat.parse_turns(F.col("formatted")).alias("turns"))


def test_any_content_reads_back_identical(spark):
    texts = ["".join(parts) for parts in product(PARTS, repeat=2)]
    rows = [(i // 4, i, PARTS[i % 7] if i % 3 else "assistant", text, None) for i, text in enumerate(texts)]
    for row in read_back(chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect():
        source = [(role, text) for conv, _, role, text, _ in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == source
        spans = [row.formatted[s.start - 1 : s.start - 1 + s.length] for s in row.loss_spans]
        plain = [span.replace("\\l", "<").replace("\\b", "\\") for span in spans]
        assert plain == [text for role, text in source if role == "assistant"]


def test_ordinary_text_is_left_as_it_is(spark):
    rows = [(1, 1, "assistant", "see C:\\temp & <b>", None), (1, 0, "user", "hi", None)]
    row = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nsee C:\\temp & <b><|im_end|>\n"


def test_odd_rows(spark):
    rows = [(1, None, None, None, 5), (1, 2, "user", "b", 5), (1, 2, "user", "a", 5), (1, 2, "user", "a", 5), (None, 1, "x", "", 5)]
    found = {row.conv_id: row.turns for row in read_back(chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert [turn.text for turn in found[1]] == ["a", "a", "b", ""]
    assert len(found[None]) == 1
    assert chat.formatted_digests(spark.createDataFrame([], SCHEMA)).collect() == []
