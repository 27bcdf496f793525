"""Licence detection for every file in a set of source trees.

Each line, each paragraph and the full text are matched as separate *passages*, so a header is detected
anywhere in a file. A passage is represented as a sparse TF-IDF vector and matches the template with the
highest cosine similarity, if that meets a threshold. Files without a match inherit from the licence file
in the nearest ancestor directory that has one, which is resolved by joining on paths.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from dealvault.llm.licence_templates import TEMPLATES
from dealvault.llm.runtime import to_id_column, map_texts, to_text_column
from dealvault.llm.words import (
    Words,
    counts_to_bounds,
    make_byte_class,
    bounds_to_group_ids,
)
from dealvault.operators.joins import MaterializedLookup
from dealvault.session import materialize

Templates = Mapping[str, Sequence[str]]

WORD_BYTE_CLASS = make_byte_class(
    bytes(value for value in range(256) if value > 127 or chr(value).isalnum())
)
LICENCE_FILE_PATTERN = (
    r"(?i)\A((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?\z"
)
# A single rare word such as "mit" can dominate the cosine similarity, so a match must share
# this many words with the template (or all of them, for shorter templates).
MIN_SHARED_WORDS = 3
# Assigned to licence files that match no template. They still override licences in parent directories.
UNRECOGNISED = "NOASSERTION"


class TemplateIndex:
    """Inverted index of the templates' L2-normalised TF-IDF vectors.

    Inverse document frequency is computed over licences, so the words that distinguish them get the
    highest weights and a file's result does not depend on other files. Out-of-vocabulary (OOV) words
    only contribute to a passage's norm, each weighted by the mean IDF of the template words.
    """

    def __init__(self, templates: Templates):
        self.licences = pa.array(
            [name for name, texts in templates.items() for _ in texts], pa.string()
        )
        words = _split_words(
            pa.array(
                [text for texts in templates.values() for text in texts], pa.string()
            )
        )
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        template_ids = bounds_to_group_ids(words.bounds)
        licence_ids = self.licences.dictionary_encode().indices.to_numpy()
        self._idf = 1 + np.log(
            (1 + len(templates))
            / (1 + np.bincount(_count_pairs(licence_ids[template_ids], term_ids)[1]))
        )
        self._foreign_weight = self._idf[term_ids].mean()
        posting_terms, self._templates, counts = _count_pairs(term_ids, template_ids)
        weights = self._weigh(posting_terms, counts)
        self._weights = (
            weights / np.sqrt(np.bincount(self._templates, weights**2))[self._templates]
        )
        self._bounds = counts_to_bounds(np.bincount(posting_terms))
        self._template_words = words.counts
        self._needed_words = np.minimum(
            np.bincount(self._templates, minlength=len(self.licences)), MIN_SHARED_WORDS
        )

    def match(self, texts: pa.Array, threshold: float) -> dict[str, pa.Array]:
        """Return the ``declared`` licence and its ``similarity`` for each text, or nulls if nothing matches.

        Multiple matches are ranked by cosine similarity times the template's word count, so a licence
        takes precedence over an "All rights reserved" line above it.
        """
        words = _split_words(texts)
        term_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        text_ids = bounds_to_group_ids(words.bounds)
        line_numbers = np.searchsorted(
            np.flatnonzero(words.data == ord("\n")), words.starts
        )
        is_text_start = np.diff(text_ids, prepend=-1) > 0
        line_deltas = np.diff(line_numbers, prepend=0)
        matches = []
        for is_passage_start in (
            is_text_start | (line_deltas > 0),
            is_text_start | (line_deltas > 1),
            is_text_start,
        ):
            passage_ids, template_ids, scores = self._nearest_templates(
                term_ids, np.cumsum(is_passage_start) - 1, threshold
            )
            matches.append(
                (text_ids[is_passage_start][passage_ids], template_ids, scores)
            )
        matched_text_ids, template_ids, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((template_ids, -scores * self._template_words[template_ids]))
        best_indices = pa.array(order).take(
            pc.index_in(np.arange(len(texts)), pa.array(matched_text_ids[order]))
        )
        return {
            "declared": self.licences.take(template_ids).take(best_indices),
            "similarity": pa.array(scores).take(best_indices),
        }

    def _nearest_templates(
        self, term_ids: np.ndarray, passage_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the matching passage ids, with the best template and cosine similarity for each."""
        passage_lengths = np.bincount(passage_ids)
        known_indices = np.flatnonzero(term_ids >= 0)
        entry_passages, entry_terms, counts = _count_pairs(
            passage_ids[known_indices], term_ids[known_indices]
        )
        weights = self._weigh(entry_terms, counts)
        known_squared_norms = np.bincount(
            entry_passages, weights**2, len(passage_lengths)
        )
        squared_norms = (
            known_squared_norms
            + (
                passage_lengths
                - np.bincount(entry_passages, counts, len(passage_lengths))
            )
            * self._foreign_weight**2
        )
        # Prune passages: cosine similarity cannot exceed the ratio of the in-vocabulary norm to the full norm.
        is_candidate = known_squared_norms >= threshold**2 * squared_norms
        candidates = np.flatnonzero(is_candidate)
        candidate_entries = np.flatnonzero(is_candidate[entry_passages])
        posting_bounds = counts_to_bounds(
            np.diff(self._bounds)[entry_terms[candidate_entries]]
        )
        entry_indices = candidate_entries[bounds_to_group_ids(posting_bounds)]
        posting_indices = (
            self._bounds[entry_terms[entry_indices]]
            + np.arange(posting_bounds[-1])
            - posting_bounds[bounds_to_group_ids(posting_bounds)]
        )
        products = (
            weights[entry_indices]
            * self._weights[posting_indices]
            / np.sqrt(squared_norms[entry_passages[entry_indices]])
        )
        matrix_indices = (
            np.searchsorted(candidates, entry_passages[entry_indices]),
            self._templates[posting_indices],
        )
        scores, shared_word_counts = np.zeros((2, len(candidates), len(self.licences)))
        np.add.at(scores, matrix_indices, products)
        np.add.at(shared_word_counts, matrix_indices, 1)
        scores[shared_word_counts < self._needed_words] = 0
        best_scores = scores.max(axis=1).round(9)
        return (
            candidates[best_scores >= threshold],
            scores.argmax(axis=1)[best_scores >= threshold],
            best_scores[best_scores >= threshold],
        )

    def _weigh(self, term_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts)) * self._idf[term_ids]


def scan_files(
    files: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Detect the licence for each row of ``files`` (doc_id, repo, path, text).

    Returns doc_id, repo, path, license, basis, similarity and found_in.

    ``basis`` is ``license_file`` for a licence file, ``header`` for any other file that declares a licence,
    ``inherited``, or ``none`` (with null license, similarity and found_in). ``found_in`` is the path of the
    declaring file. If a directory has several licence files, the one with the highest similarity is used,
    with ties broken by the greatest path.

    Null text is treated as empty. A file with a null repo or path belongs to no directory, so it neither
    inherits nor propagates a licence. Duplicate rows are preserved, null ids are passed through, extra
    columns are ignored, and empty input produces empty output.
    """
    index = files.sparkSession.sparkContext.broadcast(TemplateIndex(templates))
    texts = files.select(
        to_id_column(),
        col("repo").cast("string"),
        col("path").cast("string"),
        to_text_column(),
    )
    matched = map_texts(
        texts,
        lambda block: index.value.match(block, threshold),
        "declared string, similarity double",
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_licence_file = try_element_at(path_parts, lit(-1)).rlike(LICENCE_FILE_PATTERN)
    licence = coalesce("declared", when(is_licence_file, UNRECOGNISED))
    declaration = struct(
        "similarity", col("path").alias("found_in"), licence.alias("license")
    )
    derived_columns = {
        "directory": F.slice(
            path_parts, lit(1), greatest(size(path_parts) - 1, lit(0))
        ),
        "is_licence_file": is_licence_file,
        "own": when(licence.isNotNull(), declaration),
    }
    scanned_files = materialize(matched.withColumns(derived_columns))
    basis = (
        when(col("is_licence_file"), "license_file")
        .when(isnotnull("own"), "header")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    with_inherited = MaterializedLookup(
        _resolve_inherited_licences(scanned_files)
    ).add_to(scanned_files, ["repo", "directory"])
    return with_inherited.withColumns(
        {"basis": basis, "valid": coalesce("own", "inherited")}
    ).select(
        "doc_id",
        "repo",
        "path",
        "valid.license",
        "basis",
        "valid.similarity",
        "valid.found_in",
    )


def _resolve_inherited_licences(scanned_files: DataFrame) -> DataFrame:
    """Resolve the nearest licence file at or above each directory, once per directory rather than per file."""
    licence_files_by_dir = scanned_files.filter("is_licence_file").groupBy(
        "repo", col("directory").alias("ancestor")
    )
    ancestors = (
        scanned_files.select("repo", "directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("directory"))))
        .withColumn("ancestor", F.slice("directory", lit(1), col("depth")))
    )
    licensed_ancestors = MaterializedLookup(
        licence_files_by_dir.agg(F.max("own").alias("own"))
    ).add_to(ancestors, ["repo", "ancestor"], "inner")
    return licensed_ancestors.groupBy("repo", "directory").agg(
        max_by("own", "depth").alias("inherited")
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), WORD_BYTE_CLASS)


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (first, second) pairs and their counts. Values must fit in 32 bits."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
