"""Small raw input files for ETL load tests. The corrupt records are synthetic."""

import json
from pathlib import Path

from playmart import Warehouse
from playmart.plans import etl
from playmart.sources.manifest import LOG_KEYS
from tests.support.compare import to_tuples

SINGLE_LOAD_ROW_COUNTS = {
    "staging_events": 4,
    "staging_songs": 2,
    "songplays": 3,
    "users": 2,
    "songs": 2,
    "artists": 1,
    "time": 3,
}


def make_request_json(
    user_id: int, offset_seconds: int, title: str | None, page: str = "NextSong"
) -> str:
    user_fields = {
        "userId": str(user_id),
        "firstName": f"Name{user_id}",
        "lastName": "Lee",
        "level": "free",
    }
    return json.dumps(
        {
            **user_fields,
            "page": page,
            "ts": 1_735_000_000_000 + offset_seconds * 1000,
            "artist": "Ava",
            "song": title,
        }
    )


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")


def write_raw_files(base_dir: Path) -> etl.RawFiles:
    write(
        base_dir / "logs/2024/12/a.json",
        f"{make_request_json(1, 1, 'One')}\r\n\n{make_request_json(1, 2, 'Two')}\n",
    )
    write(
        base_dir / "logs/2025/01/b.json",
        f"{make_request_json(2, 0, None, 'Home')}\n{{cut off\n{make_request_json(2, 3, 'One')}",
    )
    base_song = {"artist_id": "AR1", "artist_name": "Ava", "year": 0}
    write(
        base_dir / "songs/A/B/C/one.json",
        json.dumps({**base_song, "song_id": "S1", "title": "One"}, indent=2),
    )
    write(
        base_dir / "songs/two.json",
        json.dumps({**base_song, "song_id": "S2", "title": "Two"}),
    )
    write(base_dir / "songs/A/empty.json", "")
    write(base_dir / "songs/A/glued.json", '{"song_id": "S3"}\n{"song_id": "S4"}')
    write(
        base_dir / "paths.json",
        json.dumps({"jsonpaths": [f"$['{key}']" for key in LOG_KEYS]}),
    )
    return etl.RawFiles(
        *(str(base_dir / name) for name in ("logs", "paths.json", "songs"))
    )


def counts(warehouse: Warehouse) -> dict[str, int]:
    return dict(to_tuples(etl.get_row_counts(warehouse)))
