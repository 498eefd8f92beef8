"""Entity resolution: find duplicate or related dealers and branches across different ids."""
