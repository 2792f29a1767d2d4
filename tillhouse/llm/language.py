"""Word-level and document-level language identification, with support for code-switched text."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import list_array, struct_array
from tillhouse.llm.sampling import collect_training_sample
from tillhouse.llm.tagger import Words, WordTagger
from tillhouse.llm.tasks import text_column, with_text_results

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, n_words long, segments array<struct<lang string, start long, end long>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A linear-chain conditional random field whose labels are languages."""

    languages: tuple[str, ...]
    tagger: WordTagger

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str = "text",
        language: str = "lang",
        sample_bytes: int = 4 << 20,
        steps: int = 80,
    ) -> Self:
        """Train on a sample of up to roughly ``sample_bytes`` of documents, balanced across languages.

        Words inherit their document's language label, and passages from different documents are spliced to learn the
        transition cost. Documents with a null language are ignored. With no labeled data, every prediction is ``und``.
        """
        examples = documents.select(
            text_column(text).alias("text"), text_column(language).alias("label")
        )
        texts, labels = collect_training_sample(examples, sample_bytes, balanced=True)
        words = Words.of(texts)
        has_words = words.spans.counts > 0
        languages, label_ids = np.unique(labels[has_words], return_inverse=True)
        languages = tuple(languages) or (UNDETERMINED,)
        word_labels = np.repeat(label_ids, words.spans.counts[has_words])
        return cls(languages, WordTagger.fit(words, word_labels, len(languages), steps))

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Label every word using the forward-backward algorithm and add four result columns. Does not shuffle.

        ``lang_pred`` is the language with the highest mean marginal over the words, with ties broken alphabetically,
        and ``score`` is that mean. ``n_words`` is the word count, and ``segments`` lists the runs of same-language
        words with their offsets. A text that is null or has no letters gets ``und``, a score of 0 and no segments.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)
        return with_text_results(
            documents, lambda texts: model.value._identify(texts), _RESULT_SCHEMA, text
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        marginals = self.tagger.marginals(words)
        text_ids = words.spans.owners
        word_counts = words.spans.counts
        mean_probs = np.array(
            [np.bincount(text_ids, row, len(texts)) for row in marginals]
        ) / np.maximum(word_counts, 1)
        label_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        first_words, runs = words.stretches(labels)
        segments = struct_array(
            {
                "lang": label_names.take(labels[first_words]),
                "start": runs.starts,
                "end": runs.ends,
            }
        )
        return struct_array(
            {
                "lang_pred": label_names.take(
                    np.where(
                        word_counts > 0, mean_probs.argmax(axis=0), len(self.languages)
                    )
                ),
                "score": np.minimum(mean_probs.max(axis=0), 1),
                "n_words": word_counts,
                "segments": list_array(runs.offsets, segments),
            }
        )
