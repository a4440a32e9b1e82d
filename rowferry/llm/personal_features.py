"""Feature extraction for the personal data tagger: token features, chain edges and skip edges."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from rowferry.llm.arrays import mix64, counts_to_run_ids, lookup_indices, find_runs
from rowferry.llm.personal_patterns import PATTERN_KINDS
from rowferry.llm.skip_chain import Graph
from rowferry.llm.spans import Span
from rowferry.llm.words import ALPHANUMERIC, Words, extend_hashes, split_words

# Cue words that often appear next to personal data, plus common given names.
CUES = {
    "title": "mr mrs ms miss dr prof sir madam herr frau monsieur madame mme señor señora".split(),
    "greeting": "dear hello regards sincerely signed contact author patient attn".split(),
    "naming": "name named surname nombre".split(),
    "given": """
        james john robert michael william david richard joseph thomas charles daniel matthew andrew peter george
        mary patricia jennifer linda elizabeth barbara susan jessica sarah karen nancy laura emily alice maria
        carlos miguel pierre sophie claire klaus stefan ahmed fatima priya
    """.split(),
    "number": "phone tel telephone mobile fax call ssn passport account iban licence insurance born birth".split(),
    "street": "street avenue road drive boulevard square terrace".split(),
    "filler": "is no number me at on".split(),
}
_CUE_CLASS = {name: class_id for class_id, name in enumerate(CUES, 1)}
_CUE_HASHES = split_words(
    pa.array([" ".join(words) for words in CUES.values()])
).hashes()
_CLASS_OF_CUE = np.array(
    [*(_CUE_CLASS[name] for name, words in CUES.items() for _ in words), 0], np.int16
)

_LOWER, _CAPITALISED, _UPPER, _DIGITS, _CODE = range(5)
_SPACE, _HYPHEN, _JOINED, _FULL_STOP, _COLON, _COMMA, _OTHER_GAP, _NEW_TEXT = range(8)
_SHAPES, _LENGTHS, _CLASSES = 5, 11, len(CUES) + 1
_IN_EMAIL = PATTERN_KINDS.index("email") + 1
_IN_DOMAIN = len(PATTERN_KINDS) + 1

# Indexed by the first byte of the gap between two tokens and by whether the gap is longer than one byte.
_GAP_TYPE_BY_BYTE = np.full((256, 2), _OTHER_GAP, np.int16)
for _sign, _kinds in {
    " ": (_SPACE, _OTHER_GAP),
    "-": (_HYPHEN, _OTHER_GAP),
    ".": (_JOINED, _FULL_STOP),
    "/": (_JOINED, _OTHER_GAP),
    "_": (_JOINED, _OTHER_GAP),
    ")": (_HYPHEN, _HYPHEN),
    ":": (_COLON, _COLON),
    ",": (_COMMA, _COMMA),
}.items():
    _GAP_TYPE_BY_BYTE[ord(_sign)] = _kinds

# Whether a token starts with an uppercase letter, indexed by its first two bytes. Covers 1- and 2-byte UTF-8 only.
_IS_CAPITAL = np.zeros((256, 256), bool)
for _letter in filter(str.isupper, map(chr, range(0x800))):
    _IS_CAPITAL[tuple(_letter.encode())] = True

# Mentions share a stem if this many leading bytes match, ignoring ASCII case.
_STEM_BYTES = 7
_TEMPLATE_SIZE = _SHAPES * _CLASSES * _LENGTHS
_N_TEMPLATES = 9
N_FEATURES = _N_TEMPLATES * _TEMPLATE_SIZE
N_SKIP_TYPES = 4


def tokenize(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens."""
    return split_words(texts, ALPHANUMERIC)


def get_character_offsets(tokens: Words, row: int) -> np.ndarray:
    """Return the buffer offset of each code point in a text, followed by the text's end offset."""
    start, end = tokens.text_starts[row : row + 2]
    return start + np.flatnonzero(tokens.data[start:end] & 0xC0 != 0x80)


def label_tokens(
    tokens: Words, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Label each token with the 1-based index in ``kinds`` of the span it starts in, or 0 if there is none."""
    labels = np.zeros(len(tokens.starts), np.int16)
    for row, row_spans in enumerate(spans):
        offsets = get_character_offsets(tokens, row) if row_spans else None
        for kind, start, end in row_spans:
            start_token, end_token = np.searchsorted(
                tokens.starts, offsets[[start, end]]
            )
            labels[start_token:end_token] = kinds.index(kind) + 1
    return labels


def build_feature_graph(
    tokens: Words, pattern_spans: Sequence[Sequence[Span]]
) -> Graph:
    """Build the CRF graph over all tokens. ``pattern_spans`` holds each text's regex matches, used as features."""
    text_ids = counts_to_run_ids(tokens.counts)
    lengths = tokens.ends - tokens.starts
    lowercased = tokens._replace(
        data=np.frombuffer(tokens.data.tobytes().lower(), np.uint8)
    )
    token_hashes = lowercased.hashes()

    def neighbour_values(
        values: np.ndarray, offset: int, fill_value: int = 0
    ) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or ``fill_value`` beyond its text's boundary."""
        shifted = np.roll(values, -offset)
        boundary_indices = tokens.bounds[:, None] + (
            np.arange(-offset) if offset < 0 else np.arange(-offset, 0)
        )
        shifted[
            boundary_indices[
                (boundary_indices >= 0) & (boundary_indices < len(shifted))
            ]
        ] = fill_value
        return shifted

    shape = _classify_token_shapes(tokens)
    capped_length = np.minimum(lengths, _LENGTHS - 1).astype(np.int16)
    cue = _CLASS_OF_CUE[lookup_indices(token_hashes, _CUE_HASHES)]
    gap_after = _GAP_TYPE_BY_BYTE[
        tokens.data[tokens.ends],
        (np.roll(tokens.starts, -1) - tokens.ends != 1).view(np.uint8),
    ]
    numeric_indices = np.flatnonzero(shape == _DIGITS)
    gap_after[
        numeric_indices[tokens.data[tokens.ends[numeric_indices] + 1] == ord("(")]
    ] = _HYPHEN
    gap_after[tokens.bounds[1:][tokens.counts > 0] - 1] = _NEW_TEXT
    gap_before = np.roll(gap_after, 1)
    pattern = _label_pattern_tokens(tokens, pattern_spans)
    prev_cue, prev2_cue, next_cue, next2_cue = (
        neighbour_values(cue, offset) for offset in (-1, -2, 1, 2)
    )

    # A capitalised word that also appears in lowercase in the same text is probably not a proper noun.
    capitalised_indices = np.flatnonzero((shape == _CAPITALISED) | (shape == _UPPER))
    text_word_keys = extend_hashes(token_hashes, text_ids.view(np.uint64))
    unique_keys, inverse = np.unique(
        text_word_keys[capitalised_indices], return_inverse=True
    )
    has_lowercase_form = np.zeros(len(unique_keys) + 1, bool)
    has_lowercase_form[
        lookup_indices(text_word_keys[(shape == _LOWER) & (pattern == 0)], unique_keys)
    ] = True
    is_common_word = np.zeros(len(shape), bool)
    is_common_word[capitalised_indices] = has_lowercase_form[inverse]

    # Each template crosses the token shape with a primary feature and, only if that is non-zero, a secondary one.
    templates = [
        (cue, capped_length),
        (pattern, is_common_word),
        (is_common_word, 0),
        (prev_cue, gap_before),
        (prev_cue, capped_length),
        (prev2_cue, prev_cue),
        (prev2_cue, neighbour_values(shape, -1) * 2 + (gap_before <= _JOINED)),
        (next_cue, gap_after),
        (next2_cue, neighbour_values(shape, 1)),
    ]
    features = [
        template_id * _TEMPLATE_SIZE
        + (shape * _CLASSES + primary) * _LENGTHS
        + secondary * (primary > 0)
        for template_id, (primary, secondary) in enumerate(templates)
    ]

    mentions = np.flatnonzero(
        ((shape != _LOWER) | (pattern == _IN_EMAIL)) & ~is_common_word & (lengths >= 3)
    )
    stems = np.where(
        shape[mentions] >= _DIGITS,
        token_hashes[mentions],
        mix64(
            lowercased.load(
                tokens.starts[mentions], np.minimum(lengths[mentions], _STEM_BYTES)
            )
        ),
    )
    # A skip edge's potential depends on the strongest context hint across all mentions of its word.
    is_name_cue = (cue > 0) & (cue <= _CUE_CLASS["given"])
    same_sentence = (gap_before != _FULL_STOP) | (prev_cue == _CUE_CLASS["title"])
    propagates_cue = (shape != _LOWER) | (cue > 0)

    def follows_cue(cue_mask: np.ndarray) -> np.ndarray:
        """Flag tokens that follow a cue, either directly or after one word such as "is" or a first name."""
        follows_directly = neighbour_values(cue_mask, -1) & same_sentence
        return follows_directly | (
            neighbour_values(follows_directly & propagates_cue, -1) & same_sentence
        )

    name_hint = follows_cue(is_name_cue) | (cue == _CUE_CLASS["given"])
    number_hint = follows_cue(cue == _CUE_CLASS["number"])
    hints = np.select(
        [name_hint, pattern == _IN_EMAIL, number_hint | (pattern > 0)], [3, 2, 1]
    )
    return Graph(
        features,
        gap_after[:-1] <= _JOINED,
        *_build_skip_edges(mentions, text_ids[mentions], stems, hints[mentions]),
    )


def _classify_token_shapes(tokens: Words) -> np.ndarray:
    first_byte = tokens.data[tokens.starts]
    last_byte = tokens.data[tokens.ends - 1]
    starts_digit = first_byte <= ord("9")
    ends_digit = last_byte <= ord("9")
    starts_upper = _IS_CAPITAL[first_byte, tokens.data[tokens.starts + 1]]
    conditions = [
        starts_digit & ends_digit,
        starts_digit | ends_digit,
        starts_upper & (last_byte <= ord("Z")),
        starts_upper,
    ]
    return np.select(conditions, [_DIGITS, _CODE, _UPPER, _CAPITALISED], _LOWER).astype(
        np.int16
    )


def _label_pattern_tokens(
    tokens: Words, pattern_spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Apply ``label_tokens``, then relabel email domains because they do not identify a person."""
    labels = label_tokens(tokens, pattern_spans, PATTERN_KINDS)
    for i in np.flatnonzero(labels == _IN_EMAIL).tolist():
        separator = chr(tokens.data[tokens.starts[i] - 1])
        is_adjacent = tokens.ends[i - 1] + 1 == tokens.starts[i]
        if separator == "@" or (
            separator in ".-" and is_adjacent and labels[i - 1] == _IN_DOMAIN
        ):
            labels[i] = _IN_DOMAIN
    return labels


def _build_skip_edges(
    mentions: np.ndarray, text_ids: np.ndarray, stems: np.ndarray, hints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link each mention to the next one with the same stem in its text, at any distance.

    Linking only consecutive mentions keeps the edge count linear in the number of tokens.
    """
    order = np.lexsort((stems, text_ids))
    run_starts, run_lengths = find_runs(text_ids[order], stems[order])
    is_repeat = np.ones(len(order), bool)
    is_repeat[run_starts] = False
    repeats = np.flatnonzero(is_repeat)
    return (
        mentions[order[repeats - 1]],
        mentions[order[repeats]],
        np.repeat(np.maximum.reduceat(hints[order], run_starts), run_lengths)[repeats],
    )
