"""Dense features for the toxicity classifier, derived only from the document text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from castgraph.llm.arrays import to_list_array, offsets_to_parent_indices, sums
from castgraph.llm.lexicon import MIN_WEIGHT, Lexicon, Tokens

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "yourselves", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch", "euer"),
    *("tu", "toi", "ton", "tes", "vous", "votre", "vos"),
    *("tú", "ti", "tus", "usted", "ustedes", "vosotros"),
)
PROXIMITY_WINDOW = 4

_WEIGHT_THRESHOLDS = (MIN_WEIGHT, 0.6, 0.75, 0.9)
_PUNCTUATION_PATTERN = "[" + "".join("\\" + char for char in string.punctuation) + "]"


def compute_dense_features(
    lexicon: Lexicon, texts: pa.Array, folds: pa.Array
) -> dict[str, np.ndarray]:
    """Return per-text feature values keyed by feature name. Texts with no words get all zeros."""
    tokens = Tokens(texts)
    codes, offsets = tokens.codes, tokens.offsets
    n_words = np.diff(offsets)
    text_indices = offsets_to_parent_indices(offsets)

    def mean_per_text(token_values: np.ndarray) -> np.ndarray:
        return sums(token_values, offsets) / np.maximum(n_words, 1)

    def map_to_tokens(form_values: pa.Array) -> np.ndarray:
        return form_values.to_numpy(zero_copy_only=False)[codes]

    token_folds = folds.to_numpy()[text_indices]
    word_weights = lexicon.weigh_words(tokens.words)[token_folds, codes]
    stem_weights = lexicon.weigh_stems(tokens.words)[token_folds, codes]
    # Lexicon features go first because trees break ties between equal splits by feature order.
    features = {}
    for term_type, weights in (("word", word_weights), ("stem", stem_weights)):
        # The fourth power lets one strong term outweigh many weak ones.
        features[f"{term_type}_density"] = mean_per_text(np.square(np.square(weights)))
        for threshold in _WEIGHT_THRESHOLDS:
            features[f"{term_type}_hits_{threshold}"] = hits = sums(
                weights >= threshold, offsets
            )
            features[f"{term_type}_density_{threshold}"] = hits / np.maximum(n_words, 1)

    is_second_person = map_to_tokens(
        pc.is_in(tokens.words, pa.array(SECOND_PERSON_PRONOUNS))
    )
    uppercase_counts = map_to_tokens(pc.count_substring_regex(tokens.forms, r"\p{Lu}"))
    features |= {
        "second_person_rate": mean_per_text(is_second_person),
        "second_person_proximity": mean_per_text(
            word_weights * _compute_proximity(is_second_person, text_indices)
        ),
        "capitals_rate": mean_per_text(uppercase_counts),
        "shouting_rate": mean_per_text(
            map_to_tokens(pc.utf8_is_upper(tokens.forms)) & (uppercase_counts >= 3)
        ),
        "punctuation_rate": mean_per_text(
            map_to_tokens(pc.count_substring_regex(tokens.forms, _PUNCTUATION_PATTERN))
        ),
        "exclamation_rate": mean_per_text(
            map_to_tokens(pc.count_substring(tokens.forms, "!"))
        ),
        "obfuscation_rate": mean_per_text(tokens.disguised[codes]),
        "obfuscated_density": mean_per_text(tokens.disguised[codes] * word_weights),
        "log_words": np.log1p(n_words),
    }
    return features


def build_feature_vectors(
    lexicon: Lexicon, texts: pa.Array, folds: pa.Array
) -> pa.Array:
    """Assemble the output of :func:`compute_dense_features` into one list of doubles per text."""
    matrix = np.column_stack(
        list(compute_dense_features(lexicon, texts, folds).values())
    )
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _compute_proximity(is_target: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return each token's inverse distance to the nearest other target token in the same text.

    Tokens with no such target within ``PROXIMITY_WINDOW`` get 0.
    """
    proximity = np.zeros(len(is_target))
    target_positions = np.flatnonzero(is_target)
    for distance in range(PROXIMITY_WINDOW, 0, -1):
        for positions in (target_positions - distance, target_positions + distance):
            in_bounds = (positions >= 0) & (positions < len(is_target))
            same_text = (
                text_indices.take(positions, mode="clip")
                == text_indices[target_positions]
            )
            proximity[positions[in_bounds & same_text]] = 1 / distance
    return proximity
