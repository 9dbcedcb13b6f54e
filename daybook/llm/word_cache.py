"""A size-bounded cache for expensive per-word computations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CHUNKS = 32


class WordCache:
    """A least-frequently-used (LFU) cache of one row per word, stored in Arrow arrays of at most ``max_bytes``.

    When the limit is exceeded, the words requested by the fewest calls are evicted until it is at most half full.
    """

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        self._known: pa.Table | None = None
        self._uses = np.zeros(0, np.int32)

    @property
    def nbytes(self) -> int:
        """Current size of the cache in bytes."""
        return 0 if self._known is None else self._known.nbytes + self._uses.nbytes

    def rows(
        self, words: pa.Array, compute_rows: Callable[[pa.Array], pa.Table]
    ) -> pa.Table:
        """Return one row for each of the distinct ``words``, passing only cache misses to ``compute_rows``."""
        cached = self._known
        if cached is None:
            cached = compute_rows(words[:0]).append_column("word", words[:0])
        word_indices = pc.index_in(cached["word"], words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        miss_indices = np.delete(np.arange(len(words)), word_indices[is_hit])
        new_rows = compute_rows(words.take(miss_indices)).append_column(
            "word", words.take(miss_indices)
        )
        result = pa.concat_tables([cached.filter(is_hit), new_rows]).drop_columns(
            "word"
        )

        self._known = pa.concat_tables([cached, new_rows])
        self._uses = np.concatenate(
            [self._uses + is_hit, np.ones(len(new_rows), np.int32)]
        )
        if self.nbytes > self._max_bytes:
            self._evict()
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return result.take(
            np.argsort(np.concatenate([word_indices[is_hit], miss_indices]))
        ).combine_chunks()

    def _evict(self) -> None:
        while len(self._uses) and self.nbytes > self._max_bytes // 2:
            num_to_keep = len(self._uses) * (self._max_bytes // 2) // self.nbytes
            keep_mask = np.zeros(len(self._uses), bool)
            keep_mask[np.argsort(-self._uses, kind="stable")[:num_to_keep]] = True
            self._known, self._uses = (
                self._known.filter(keep_mask),
                self._uses[keep_mask],
            )
        # Decay the counts so that new words can displace old ones when the input language changes.
        self._uses //= 2
