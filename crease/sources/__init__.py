"""Reading inputs and writing the lake and warehouse."""
