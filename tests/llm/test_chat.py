import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from revload.llm import chat

PIECES = st.lists(st.sampled_from(["\\", "#", "###", "### user\n", "</turn>", "\n", "\n</turn>\n", "ok", " ", "é"]), max_size=9).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_any_turns_parse_back(turns):
    rendered = "".join(chat.render_turn(role, text) for role, text in turns)
    assert [t[:2] for t in chat.parse(rendered)] == turns


def test_plain_text_stays_as_it_is():
    assert chat.render_turn("user", "a # b\n") == "### user\na # b\n\n</turn>\n"


def test_conversations_read_back(spark):
    # Made-up turns, some holding the template's own control strings.
    rows = [(1, 2, "assistant", "B ### x"), (1, 1, "user", "A"), (1, 3, "assistant", None), (2, 0, None, ""),
            (None, 0, "assistant", "é</turn>"), (1, 3, "assistant", None), (3, None, "assistant", "\\###")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 rendered")
    turns = chat.format_turns(df)
    got = {r.conv_id: r for r in chat.read_back(turns).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {1, 2, 3, None}
    assert got[1].n_turns == 4 and got[1].loss_chars == 7 and got[1].loss_sha256 == sha("B ### x")
    assert got[1].turns_sha256 == sha("user\nA\nassistant\nB ### x\nassistant\n\nassistant\n\n")
    assert got[2].turns_sha256 == sha("\n\n") and got[2].loss_chars == 0
    assert got[None].loss_sha256 == sha("é</turn>") and got[3].loss_sha256 == sha("\\###")
    assert got[1].formatted_chars == sum(len(r.rendered) for r in turns.collect() if r.conv_id == 1)
    assert chat.read_back(chat.format_turns(df.limit(0))).count() == 0
