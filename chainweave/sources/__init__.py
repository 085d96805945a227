"""Sources: landed tables, the message log and node access."""

from chainweave.sources.landed import Landed, read_landed

__all__ = ["Landed", "read_landed"]
