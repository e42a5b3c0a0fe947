"""Column expressions used by the graph operators and sinks."""

from citeweave.functions.ids import java_string_hash, vertex_key, with_vertex_id

__all__ = ["java_string_hash", "vertex_key", "with_vertex_id"]
