"""Writers for exports, rankings and published results."""

from postwave.sinks.files import (
    append_posts,
    publish,
    publish_folder,
    read_exported_posts,
    to_json_lines,
    write_posts,
    write_ranking,
)

__all__ = [
    "append_posts", "publish", "publish_folder", "read_exported_posts", "to_json_lines",
    "write_posts", "write_ranking",
]
