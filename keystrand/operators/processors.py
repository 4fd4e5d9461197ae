"""Interfaces for stateful per-key record processing in Python, for batch and streaming jobs."""

import abc
import copy
from collections.abc import Callable, Iterable, Iterator
from types import MappingProxyType
from typing import NoReturn

from keystrand.operators.batches import Record


class ValueState:
    """A single state value for the current key; None until it is set."""

    def __init__(self, entries: dict):
        self._entries = entries

    def get(self) -> object:
        return self._entries.get(0)

    def set(self, value: object) -> None:
        self._entries[0] = value


class KeyedState:
    """Registry of a processor's state variables. The returned handles are always scoped to the current key."""

    def __init__(
        self,
        handle_factory: Callable[[dict], object] = lambda entries: entries,
        maps: dict[str, dict] | None = None,
    ):
        self.maps = {} if maps is None else maps
        self.types: dict[str, tuple[str, str]] = {}
        self._handle = handle_factory

    def map(self, name: str, key_type: str, value_type: str) -> dict:
        """Declare map state with Spark SQL key and value types, and return it as a mutable dict."""
        if name in self.types:
            raise ValueError(f"the state {name!r} is declared twice")
        self.types[name] = key_type, value_type
        return self._handle(self.maps.setdefault(name, {}))

    def value(self, name: str, value_type: str) -> ValueState:
        """Declare value state with a Spark SQL type."""
        return ValueState(self.map(name, "int", value_type))

    def switch_to(self, saved_state: dict[str, Iterable]) -> None:
        """Load another key's state in place, so existing handles remain valid."""
        for name, entries in self.maps.items():
            entries.clear()
            entries.update(saved_state.get(name, ()))


class KeyedProcessor(abc.ABC):
    """Base class for stateful processors. All state kept between records must be declared in ``setup``."""

    @abc.abstractmethod
    def setup(self, state: KeyedState) -> None:
        """Declare the state. Called on every copy of the processor before its first record, so keep it cheap."""

    @abc.abstractmethod
    def process(self, record: dict) -> Iterable[Record]:
        """Process the current key's next record and yield zero or more results."""


class LookupProcessor(KeyedProcessor):
    """A processor whose state maps are lookup tables: records upsert entries regardless of their current values.

    This allows a hot key to be split across tasks. ``process`` has read-only access to the maps and must pass its
    record to ``store`` exactly once, before or after reading. Violations raise ``TypeError``, even for small keys.
    """

    @abc.abstractmethod
    def store(self, record: dict) -> None:
        """Upsert zero or more entries derived only from the record. The maps are write-only in this method."""


def init_processor(processor: KeyedProcessor) -> tuple[KeyedProcessor, KeyedState]:
    """Return an initialized copy of ``processor`` and its empty state."""
    is_lookup = isinstance(processor, LookupProcessor)
    instance, state = (
        (_GuardedProcessor(processor), KeyedState(_WriteOnly))
        if is_lookup
        else (copy.copy(processor), KeyedState())
    )
    instance.setup(state)
    return instance, state


class _WriteOnly:
    def __init__(self, entries: dict):
        self._entries = entries
        self.update = entries.update

    def __setitem__(self, key: object, value: object) -> None:
        self._entries[key] = value

    def _refuse(self, *_: object) -> NoReturn:
        raise TypeError(
            "store may only put entries; use a KeyedProcessor to read or remove them"
        )

    __getattr__ = __getitem__ = __delitem__ = __contains__ = __iter__ = __len__ = (
        _refuse
    )


class _GuardedProcessor(LookupProcessor):
    """Enforce the ``LookupProcessor`` contract with write-only and read-only copies that share the same state."""

    def __init__(self, processor: LookupProcessor):
        self._writer = copy.copy(processor)
        self._reader = copy.copy(processor)
        self._unstored = None
        self._reader.store = self._store_once

    def setup(self, state: KeyedState) -> None:
        self._writer.setup(state)
        self._reader.setup(KeyedState(MappingProxyType, state.maps))

    def store(self, record: dict) -> None:
        self._writer.store(record)

    def process(self, record: dict) -> Iterator[Record]:
        self._unstored = record
        yield from self._reader.process(record)
        if self._unstored is not None:
            raise TypeError("process must pass its record to store")

    def _store_once(self, record: dict) -> None:
        if record is not self._unstored:
            raise TypeError(
                "process may pass only its own record to store, and only once"
            )
        self._unstored = None
        self._writer.store(record)
