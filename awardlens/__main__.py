from awardlens.cli import main

main()
