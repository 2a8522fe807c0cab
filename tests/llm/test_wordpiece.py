from hypothesis import given, settings
from hypothesis import strategies as st

from revload.llm.wordpiece import WORD_START, PieceCounter, count_tokens


def greedy(word: str, pieces: set[str]) -> int:
    """Cuts the pieces out one by one."""
    found = 0
    while word:
        for end in range(len(word), 0, -1):
            if word[:end] in pieces:
                found, word = found + 1, word[end:]
                break
        else:
            found, word = found + len(word[0].encode()), word[1:]
    return found


@settings(max_examples=800, deadline=None)
@given(st.sets(st.text("abcé", min_size=1, max_size=6), max_size=12), st.text("abcéx", max_size=14))
def test_same_count_as_cutting_the_pieces(pieces, word):
    assert PieceCounter(pieces).count(word) == greedy(word, pieces)


def test_whole_texts(documents):
    pieces = {WORD_START, WORD_START + "ab", "a", "b", "abc"}
    rows = [(1, "ab abc\n abcabc  x"), (2, None), (3, ""), (4, "ab " * 100_000), (4, "ab"), (4, "ab"), (None, "é")]
    got = [tuple(r) for r in count_tokens(documents(rows), pieces).collect()]
    want = [(i, len((t or "").split()), sum(greedy(WORD_START + w, pieces) for w in (t or "").split())) for i, t in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert count_tokens(documents([]), pieces).count() == 0
