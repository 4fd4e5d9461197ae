from keystrand.cli import main

main()
