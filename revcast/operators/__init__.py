"""DataFrame -> DataFrame transforms.  Each is a declarative plan that
Catalyst optimises; none runs Python per row."""
