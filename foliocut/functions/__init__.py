"""Column expressions over paths, file versions and outcomes."""
