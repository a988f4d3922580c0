from tacit.cli import main
from tacit.llm import queries

main(modules=[queries])
