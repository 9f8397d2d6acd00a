"""Travel classes and the seat layout of an aircraft."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Cabin:
    """The seats of one travel class: `rows` rows, numbered from 1, with one seat per letter."""

    name: str
    rows: int
    letters: str

    @property
    def width(self) -> int:
        return len(self.letters)

    @property
    def seats(self) -> int:
        return self.rows * self.width


@dataclass(frozen=True)
class Layout:
    """The cabins of an aircraft, ordered front to back (highest class to lowest)."""

    cabins: tuple[Cabin, ...]

    @property
    def classes(self) -> list[str]:
        """Travel class names, ordered from lowest to highest."""
        return [cabin.name for cabin in reversed(self.cabins)]

    @property
    def seats(self) -> int:
        return sum(cabin.seats for cabin in self.cabins)


# The standard aircraft: 50 first, 100 business and 150 economy seats.
STANDARD_LAYOUT = Layout(
    (
        Cabin("first", 10, "ABCDE"),
        Cabin("business", 20, "ABCDE"),
        Cabin("economy", 25, "ABCDEF"),
    )
)
