from nextshelf.cli import discover_jobs, main
from nextshelf.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
