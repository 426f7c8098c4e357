from tokentide.cli import main
from tokentide.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
