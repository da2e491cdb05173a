"""Settings that control how an ingest splits and commits documents."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType

from ratebook.operators.document_rows import SEGMENTS_PER_RANGE
from ratebook.schemas import LONG, struct
from ratebook.sources.documents import CHUNK_SIZE

SETTINGS_SCHEMA = struct(
    segments_per_range=LONG,
    chunk_size=LONG,
    load_bytes=LONG,
    share_base_names=BooleanType(),
)


@dataclass(frozen=True)
class IngestSettings:
    """Settings for one ingest run, logged with each file so that a resumed run can reuse them.

    `load_bytes` is the amount of document text per write, which limits the work lost on failure. Replacing a
    file rewrites about a sixteenth of that. The price views join chunks to files on base name, so a file
    with a duplicate base name is rejected unless `share_base_names` is set.
    """

    segments_per_range: int = SEGMENTS_PER_RANGE
    chunk_size: int = CHUNK_SIZE
    load_bytes: int = 64 << 30
    share_base_names: bool = False

    def __post_init__(self) -> None:
        if min(self.segments_per_range, self.chunk_size, self.load_bytes) < 1:
            raise ValueError(
                "segments_per_range, chunk_size and load_bytes must be at least 1"
            )

    def as_column(self) -> Column:
        """Return the settings as a struct literal matching SETTINGS_SCHEMA."""
        return F.struct(*map(lit, asdict(self).values())).cast(SETTINGS_SCHEMA)


DEFAULT_SETTINGS = IngestSettings()
