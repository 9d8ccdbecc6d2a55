"""Table access (``tables``) and output writers (``sinks``)."""
