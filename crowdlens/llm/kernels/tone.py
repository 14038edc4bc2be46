"""Dense text features for abusive language detection."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdlens.kernels.arrays import to_list_array
from crowdlens.llm.kernels.blocks import mark_run_starts, group_into_lists
from crowdlens.llm.kernels.words import (
    to_binary_array,
    get_bytes_and_offsets,
    split_words,
    build_translation_table,
)

FEATURES = (
    "insults",
    "insult_density",
    "learned_words",
    "learned_word_density",
    "learned_word_weight",
    "learned_stems",
    "learned_stem_density",
    "learned_stem_weight",
    "abusive_words",
    "abusive_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse",
)

# Common insults and swear words in English, French, German and Spanish.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag shit stupid trash worthless
    abruti connard connasse crétin débile imbécile merde ordure salaud salope
    abschaum arschloch depp dummkopf mistkerl scheiße trottel vollidiot
    cabrón estúpida estúpido gilipollas idiota imbécil mierda pendejo
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    tu toi ton ta tes vous votre
    du dich dir dein deine euch
    tú tus usted ustedes vosotros
""".split()

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_STRIP_CHARS = string.punctuation.replace("@", "").replace("$", "") + "«»“”‘’„¿¡…"
_OBFUSCATED_PATTERN = r"[a-z][0-9@$!*._]+[a-z]|[a-z]-[a-z]-[a-z]|^[0-9$][a-z]{3}"
_STEM_LENGTH = 4
_ALPHABET = build_translation_table(rb"[ \t-\r]", lower_case=False)


class Lexicon(NamedTuple):
    """Learned ``terms`` with positive ``weights``. Stems are marked with a trailing space."""

    terms: pa.Array
    weights: np.ndarray


class _Tokens(NamedTuple):
    """A block's distinct tokens in raw, normalised and stemmed form, plus the token and text index of each word."""

    written: pa.Array
    plain: pa.Array
    stem: pa.Array
    is_obfuscated: np.ndarray
    token: np.ndarray
    text: np.ndarray


def terms(texts: pa.Array) -> dict:
    """Return the distinct words and stems of each text, used to train a lexicon."""
    tokens = _tokenize(texts)
    encoded = pa.concat_arrays([tokens.plain, tokens.stem]).dictionary_encode()
    codes = np.asarray(encoded.indices).reshape(2, -1)[:, tokens.token]
    pairs = np.sort((tokens.text << 32) + codes, axis=None)
    text_idx, term_idx = np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)
    return {
        "terms": group_into_lists(
            encoded.dictionary.take(term_idx), text_idx, len(texts)
        )
    }


def features(texts: pa.Array, lexicon: Lexicon) -> dict:
    """Compute the ``FEATURES`` vector for each text. Texts with no words get all zeros."""
    tokens = _tokenize(texts)

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.text, token_values[tokens.token], len(texts))

    n_words = np.bincount(tokens.text, minlength=len(texts)).clip(1)
    n_bytes = np.maximum(pc.binary_length(texts), 1)
    is_insult, is_second_person = (
        np.asarray(pc.is_in(tokens.plain, pa.array(word_list)))
        for word_list in (INSULTS, SECOND_PERSON)
    )
    word_weight, stem_weight = (
        _weights(form, lexicon) for form in (tokens.plain, tokens.stem)
    )
    is_abusive = is_insult | (word_weight > 0) | (stem_weight > 0)
    n_insults, n_learned_words, n_learned_stems, n_abusive = map(
        sum_per_text, (is_insult, word_weight > 0, stem_weight > 0, is_abusive)
    )
    char_classes = (
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.punctuation,
        "!?",
    )
    n_upper, n_lower, n_punctuation, n_exclamations = (
        _count_matching_bytes(tokens.written, chars) for chars in char_classes
    )
    columns = [
        *(n_insults, n_insults / n_words),
        *(n_learned_words, n_learned_words / n_words, sum_per_text(word_weight)),
        *(n_learned_stems, n_learned_stems / n_words, sum_per_text(stem_weight)),
        *(n_abusive, n_abusive / n_words),
        sum_per_text(is_second_person) / n_words,
        _second_person_proximity(
            is_abusive[tokens.token],
            is_second_person[tokens.token],
            tokens.text,
            len(texts),
        ),
        sum_per_text(n_upper) / np.maximum(sum_per_text(n_upper + n_lower), 1),
        sum_per_text((n_upper > 2) & (n_lower == 0)) / n_words,
        sum_per_text(n_punctuation) / n_bytes,
        sum_per_text(n_exclamations) / n_words,
        sum_per_text(tokens.is_obfuscated) / n_words,
        sum_per_text(tokens.is_obfuscated & is_abusive),
    ]
    return {"features": to_list_array(np.column_stack(columns))}


def _tokenize(texts: pa.Array) -> _Tokens:
    words = split_words(texts, _ALPHABET)
    encoded = words.values.dictionary_encode()
    trimmed = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), _STRIP_CHARS
    )
    data, offsets = get_bytes_and_offsets(trimmed)
    normalised = to_binary_array(
        data.tobytes().translate(_LEETSPEAK_TABLE), np.diff(offsets)
    ).cast(pa.string())
    for separator in "*._-":
        normalised = pc.replace_substring(normalised, separator, "")
    stem = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalised, 0, _STEM_LENGTH), "", " "
    )
    is_obfuscated = np.asarray(pc.match_substring_regex(trimmed, _OBFUSCATED_PATTERN))
    return _Tokens(
        encoded.dictionary,
        normalised,
        stem,
        is_obfuscated,
        np.asarray(encoded.indices),
        words.text,
    )


def _weights(tokens: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.append(lexicon.weights, 0.0)[
        pc.index_in(tokens, lexicon.terms).fill_null(-1)
    ]


def _count_matching_bytes(tokens: pa.Array, chars: str) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(tokens)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(np.isin(np.arange(256), list(chars.encode()))[data]), offsets
        )
    )


def _second_person_proximity(
    is_abusive: np.ndarray,
    is_second_person: np.ndarray,
    text_idx: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return each text's inverse minimum distance, in words, between an abusive word and a second-person pronoun.

    Texts that do not contain both get 0.
    """
    positions = np.flatnonzero(is_abusive | is_second_person)
    left, right = positions[:-1], positions[1:]
    is_valid_pair = (is_second_person[left] != is_second_person[right]) & (
        text_idx[left] == text_idx[right]
    )
    proximity = np.zeros(n_texts)
    np.maximum.at(
        proximity, text_idx[left[is_valid_pair]], 1 / (right - left)[is_valid_pair]
    )
    return proximity
