"""Re-export ``Scratch``, so corpus operators store intermediate tables the same way as the rest of the library."""

from storelens.operators.scratch import Scratch

__all__ = ["Scratch"]
