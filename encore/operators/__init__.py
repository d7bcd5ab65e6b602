"""DataFrame operators that take their column names as arguments and tolerate hot keys."""
