"""Table operators that Spark does not provide, designed so that no key or group has to fit in a single task."""
