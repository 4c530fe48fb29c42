"""Helpers for publishing messages to streaming jobs and simulating crashes."""

from pathlib import Path

from cabmeter.schemas import MESSAGES_SCHEMA
from cabmeter.streaming.job import StreamJob
from cabmeter.streaming.topics import FolderTopic
from tests.builders import write_rows


def publish(topic: FolderTopic, messages: list[dict]) -> None:
    topic_dir = Path(topic.path)
    write_rows(
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet",
        messages,
        MESSAGES_SCHEMA,
    )


def encode_document(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink write, so the batch is replayed."""
    commits_dir = Path(job.sink.checkpoint, "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
