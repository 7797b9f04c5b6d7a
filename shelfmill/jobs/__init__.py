"""Jobs that populate and maintain a lake. Each is safe to rerun after an interruption."""
