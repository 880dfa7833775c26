"""The test suite. `TEST_DATA_DIR` names the folder of sample tables: sf0.001, sf0.01 and sf0.1."""
